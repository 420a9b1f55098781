"""Vectorized tokenization and hashing of text batches, using flat NumPy arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(*ranges: tuple[int, int]) -> bytes:
    """Build a translation table that maps bytes in the inclusive ranges to 1 and all others to 0."""
    return bytes(
        any(low <= value <= high for low, high in ranges) for value in range(256)
    )


NON_WHITESPACE_BYTES = build_byte_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of integers into a single hash."""
    return mix64(
        first.astype(np.uint64, copy=False) * np.uint64(_HASH_MULTIPLIER)
        + second.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Sums of uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_run_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def unnest(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into row indices and the requested fields. Null lists are treated as empty."""
    items = lists.flatten()
    row_indices = counts_to_group_ids(lists.value_lengths().fill_null(0).to_numpy())
    return row_indices, *(
        items.field(name).to_numpy(zero_copy_only=False) for name in fields
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size below ``limit`` excluding its last element."""
    for start, count in zip(*find_runs(counts_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + count))


@dataclass(frozen=True)
class Texts:
    """A batch of texts as one UTF-8 buffer, with byte offsets in ``bounds``. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def strings(self) -> pa.LargeStringArray:
        return pa.LargeStringArray.from_buffers(
            len(self.bounds) - 1, *map(pa.py_buffer, (self.bounds, self.data))
        )

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes selected by ``byte_table`` (see :func:`build_byte_table`)."""
        return np.frombuffer(self.data.tobytes().translate(byte_table), np.bool_)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), byte_offsets
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and the text boundaries as code point offsets."""
        points = np.frombuffer(
            str(self.data.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        return points, self.characters_before(self.bounds)


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, byte_table: bytes = NON_WHITESPACE_BYTES) -> "Words":
        """Tokenize each text into maximal runs of bytes selected by ``byte_table`` (see :func:`build_byte_table`)."""
        texts = Texts.of(strings)
        in_word = texts.flags(byte_table)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, stops, np.searchsorted(starts, texts.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self, word_indices: np.ndarray | None = None) -> pa.LargeStringArray:
        """Return the words at ``word_indices`` as strings, or all words by default."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.stops
        gaps_and_words = Texts(self.texts.data, offsets).strings()
        return gaps_and_words.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices) + 1
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = combine(
            lengths, chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += group_sums(
            combine(-offsets, tail_chunks), counts_to_offsets(tail_counts)
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(counts), concat_ranges(self.bounds[:-1], counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`windows`, but also return widths. A non-empty text shorter than ``width`` is one shingle."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            counts_to_group_ids(counts),
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(self.counts, width), counts),
        )


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. Any window can be hashed in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(
            np.full(len(hashes) + 1, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )

    def at(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + width] - self._sums[starts]) * self._inverses[starts]
        )

    def every(self, width: int) -> np.ndarray:
        """Hash every window of length ``width``. Equivalent to :meth:`at` for all valid starts."""
        return mix64(
            (self._sums[width:] - self._sums[:-width]) * self._inverses[:-width]
        )
