"""Pigeonhole filter for Jaccard similarity joins over the shingle sets of one batch or tile.

Two similar sets differ in at most H shingles, where H depends on their sizes. Shingles are
hash-partitioned into segments, with the segment count set by the smaller set's size band. Each probe
set allocates a budget of H + 1 units across its segments: the first unit on a segment finds sets with
an identical subset, and the second finds those whose subset is one deletion away. Any set that is not
matched differs in more than H shingles and can be pruned.
See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    RollingHash,
    Words,
    counts_to_offsets,
    dictionary_encode,
    combine,
    group_sums,
    concat_ranges,
    find_runs,
)

# The maximum set size in each band.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(50)).astype(np.int64)

# The low bits of a signature store its band.
BAND_MASK = 63


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes for each text, delimited by the offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        text_idx, starts, widths = words.shingles(width)
        hashes = RollingHash(words.hashes()).at(starts, widths)
        for start, end in pairwise(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:end].sort()
        distinct_idx, _ = find_runs(text_idx, hashes)
        sizes = np.bincount(text_idx[distinct_idx], minlength=len(texts))
        return cls(hashes[distinct_idx], counts_to_offsets(sizes), sizes)

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of dictionary-encoded shingle ids, which are collision-free but only valid within ``texts``."""
        words = Words.of(pc.ascii_lower(texts))
        text_idx, starts, widths = words.shingles(width)
        (codes, vocabulary), shingle_ids = dictionary_encode(words.strings()), np.zeros(
            len(starts), np.int64
        )
        for offset in range(width):
            next_codes = np.where(
                offset < widths, codes.take(starts + offset, mode="clip") + 1, 0
            )
            shingle_ids = dictionary_encode(
                shingle_ids * (len(vocabulary) + 1) + next_codes
            )[0].astype(np.int64)
        text_idx, shingle_ids = np.divmod(
            np.sort(text_idx.astype(np.int64) * len(starts) + shingle_ids), len(starts)
        )
        distinct_idx, _ = find_runs(text_idx, shingle_ids)
        sizes = np.bincount(text_idx[distinct_idx], minlength=len(texts))
        return cls(shingle_ids[distinct_idx], counts_to_offsets(sizes), sizes)


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles are similar if their Jaccard index is at least ``threshold``."""

    width: int
    threshold: Fraction

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def units(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the probe budget: the maximum symmetric difference of similar sets of these sizes, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes + other_sizes) * (denominator - numerator) // (
            denominator + numerator
        ) + 1

    def units_for_smaller(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the probe budget needed to find all matches of equal or smaller size in a band."""
        return self.units(sizes, np.minimum(sizes, _BAND_UPPER_BOUNDS[bands]))

    def units_for_any(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the probe budget needed to find all matches compared in a band, including larger sets."""
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        return self.units(
            sizes,
            np.where(sizes <= upper_bounds, self._largest_partner(sizes), upper_bounds),
        )

    def segment_counts(self, bands: np.ndarray) -> np.ndarray:
        """Return the segment count per band, with headroom so each set can skip its most frequent subsets."""
        max_budgets = self.units_for_any(_BAND_UPPER_BOUNDS[bands], bands)
        return max_budgets + max_budgets // 8 + 1

    def own_bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(_BAND_UPPER_BOUNDS, sizes)

    def meeting_bands(
        self, sizes: np.ndarray, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Explode each set into its own band and all bands that may hold a smaller match, as (set ids, bands)."""
        min_bands = self.own_bands(
            -(-sizes[set_ids] * self.threshold.numerator // self.threshold.denominator)
        )
        counts = self.own_bands(sizes[set_ids]) - min_bands + 1
        return np.repeat(set_ids, counts), concat_ranges(min_bands, counts)

    def holds(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets are similar, given their intersection size and the sum of their sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def spelled_out(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's shingles as word tuples, for comparison without hash collisions."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )


class Segments:
    """Shingle sets partitioned into segments for the given ``bands``. ``bounds`` delimits each entry's segments."""

    def __init__(
        self,
        similarity: Similarity,
        shingles: ShingleSets,
        set_ids: np.ndarray,
        bands: np.ndarray,
    ):
        self.counts = similarity.segment_counts(bands)
        sizes = shingles.sizes[set_ids]
        self.bounds, self.sets = counts_to_offsets(self.counts), np.repeat(
            set_ids, self.counts
        )
        self._hashes = shingles.hashes[concat_ranges(shingles.bounds[set_ids], sizes)]
        segment_idx = (self._hashes >> np.uint64(34)).view(np.int64) * np.repeat(
            self.counts, sizes
        ) >> 30
        self.sizes = np.bincount(
            np.repeat(self.bounds[:-1], sizes) + segment_idx, minlength=self.bounds[-1]
        )
        self.shingle_bounds = counts_to_offsets(self.sizes)
        self._sums = group_sums(self._hashes, self.shingle_bounds)
        self._numbers, self._bands = concat_ranges(1, self.counts), np.repeat(
            bands, self.counts
        )

    def _signed(self, hash_sums: np.ndarray, repeats: np.ndarray | int) -> np.ndarray:
        hashes = combine(np.repeat(self._numbers, repeats), hash_sums).view(np.int64)
        return hashes & ~BAND_MASK | np.repeat(self._bands, repeats)

    def signatures(self) -> np.ndarray:
        """Return one signature per segment. Equal subsets in the same segment and band share a signature."""
        return self._signed(self._sums, 1)

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self._signed(
            np.repeat(self._sums, self.sizes) - self._hashes, self.sizes
        )


class _InvertedIndex:
    """Posting lists for a block's subsets and their one-deletion neighbours, stored in one array of set ids."""

    def __init__(self, segments: Segments):
        subsets = segments.signatures()
        neighbours = segments.deletions()
        subset_order = np.argsort(subsets)
        neighbour_order = np.argsort(neighbours)
        self._subsets = subsets[subset_order]
        self._neighbours = neighbours[neighbour_order]
        self.sets = np.concatenate(
            [
                segments.sets[subset_order],
                np.repeat(segments.sets, segments.sizes)[neighbour_order],
            ]
        )

    def lists(self, signatures: np.ndarray, of_neighbours: bool = False) -> np.ndarray:
        """Look up each signature's posting list, returning start offsets in row 0 and lengths in row 1."""
        keys, offset = (
            (self._neighbours, len(self._subsets))
            if of_neighbours
            else (self._subsets, 0)
        )
        starts = np.searchsorted(keys, signatures)
        return np.stack(
            [starts + offset, np.searchsorted(keys, signatures, "right") - starts]
        )


def generate_candidates(
    similarity: Similarity,
    shingles: ShingleSets,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's candidates, one band at a time, covering all its matches of equal or smaller size.

    The cost of a budget unit is the length of the posting lists it reads; the cheapest units are chosen.
    """
    index = _InvertedIndex(
        Segments(
            similarity,
            shingles,
            indexed_ids,
            similarity.own_bands(shingles.sizes[indexed_ids]),
        )
    )
    probe_ids, bands = similarity.meeting_bands(shingles.sizes, probe_ids)
    segments = Segments(similarity, shingles, probe_ids, bands)
    exact_postings = index.lists(segments.signatures())
    insertion_postings = index.lists(segments.signatures(), of_neighbours=True)
    deletion_postings = index.lists(segments.deletions())
    second_unit_cost = insertion_postings[1] + group_sums(
        deletion_postings[1], segments.shingle_bounds
    )
    # A segment's second unit requires its first, so it must not sort ahead of it.
    costs = np.stack(
        [exact_postings[1], np.maximum(exact_postings[1], second_unit_cost)]
    )

    budgets = similarity.units_for_smaller(shingles.sizes[probe_ids], bands)
    for probe, budget, (start, end) in zip(
        probe_ids, budgets, pairwise(segments.bounds)
    ):
        is_second_unit, segment_idx = np.divmod(
            np.argsort(costs[:, start:end].ravel(), kind="stable")[:budget], end - start
        )
        exact_segments = start + segment_idx[is_second_unit == 0]
        neighbour_segments = start + segment_idx[is_second_unit == 1]
        deletion_idx = concat_ranges(
            segments.shingle_bounds[neighbour_segments],
            segments.sizes[neighbour_segments],
        )
        postings = np.concatenate(
            [
                exact_postings[:, exact_segments],
                insertion_postings[:, neighbour_segments],
                deletion_postings[:, deletion_idx],
            ],
            axis=1,
        )
        yield probe, np.flatnonzero(np.bincount(index.sets[concat_ranges(*postings)]))


def similar_pairs(
    similarity: Similarity,
    texts: pa.Array,
    groups: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield (probe, match) pairs for matches of equal or smaller size, verified on unhashed shingles.

    Texts in the same group are not compared. The caller may merge ``groups`` in place between yields.
    """
    shingles = ShingleSets.of(texts, similarity.width)
    codes, distinct_hashes = dictionary_encode(shingles.hashes)
    in_probe = np.zeros(len(distinct_hashes), np.bool_)
    get_exact_shingles = lru_cache(maxsize=8)(
        lambda row: similarity.spelled_out(texts[row].as_py())
    )
    for probe, candidates in generate_candidates(
        similarity, shingles, indexed_ids, probe_ids
    ):
        candidates = candidates[
            (groups[candidates] != groups[probe])
            & (shingles.sizes[candidates] <= shingles.sizes[probe])
        ]
        if not len(candidates):
            continue
        probe_codes = codes[shingles.bounds[probe] : shingles.bounds[probe + 1]]
        sizes = shingles.sizes[candidates]
        in_probe[probe_codes] = True
        overlap = group_sums(
            in_probe[codes[concat_ranges(shingles.bounds[candidates], sizes)]],
            counts_to_offsets(sizes),
        )
        in_probe[probe_codes] = False
        for candidate in candidates[
            similarity.holds(overlap, sizes + len(probe_codes))
        ]:
            if groups[candidate] != groups[probe]:
                probe_set = get_exact_shingles(probe)
                candidate_set = get_exact_shingles(candidate)
                if similarity.holds(
                    len(probe_set & candidate_set), len(probe_set) + len(candidate_set)
                ):
                    yield probe, candidate


def similar_members(
    similarity: Similarity,
    texts: pa.Array,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probe, an array of its matches of equal or smaller size, and a mask of the smaller ones.

    Self-matches are excluded.
    """
    shingles = ShingleSets.of(texts, similarity.width)
    exact_shingles = ShingleSets.numbered(texts, similarity.width)
    in_probe = np.zeros(len(exact_shingles.hashes), np.bool_)
    for probe, candidates in generate_candidates(
        similarity, shingles, indexed_ids, probe_ids
    ):
        candidates = candidates[
            (candidates != probe)
            & (shingles.sizes[candidates] <= shingles.sizes[probe])
        ]
        if not len(candidates):
            continue
        probe_codes = exact_shingles.hashes[
            exact_shingles.bounds[probe] : exact_shingles.bounds[probe + 1]
        ]
        sizes = exact_shingles.sizes[candidates]
        in_probe[probe_codes] = True
        overlap = group_sums(
            in_probe[
                exact_shingles.hashes[
                    concat_ranges(exact_shingles.bounds[candidates], sizes)
                ]
            ],
            counts_to_offsets(sizes),
        )
        in_probe[probe_codes] = False
        candidates = candidates[similarity.holds(overlap, sizes + len(probe_codes))]
        yield probe, candidates, shingles.sizes[candidates] < shingles.sizes[probe]
