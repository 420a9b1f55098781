"""Detect and remove benchmark contamination in training documents.

The benchmark's normalized n-grams are broadcast as a hash set. Each document n-gram is looked up
in it, and hash matches are verified word by word. The corpus is not shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.llm import broadcast
from ledgerloom.llm.arrays import (
    RollingHash,
    Words,
    build_byte_table,
    dictionary_encode,
    range_mask,
    group_sums,
    to_list_array,
    concat_ranges,
    find_runs,
    to_struct_array,
    unnest,
)
from ledgerloom.llm.frames import TEXT, annotate, unique_column_name, store
from ledgerloom.llm.spans import SPANS_TYPE, replace_spans, spans_from_words
from ledgerloom.operators.scale import measure

# Bytes of benchmark text per broadcast. The resulting hash set is about six times this size.
SHARD_BYTES = 16 << 20

_WORD_BYTES = build_byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, hit_spans {SPANS_TYPE}"
)


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


class BenchmarkNgramIndex:
    """An inverted index from distinct n-grams, sorted by hash, to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, width: int):
        words = _normalize_words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks()
        codes, self._vocabulary = dictionary_encode(words.strings())
        self._codes = codes.astype(np.int32)

        item_idx, starts, widths = words.shingles(width)
        hashes = RollingHash(words.hashes()).at(starts, widths)
        order = np.argsort(hashes, kind="stable")
        hashes, self._items, starts, widths = (
            hashes[order],
            item_idx[order],
            starts[order],
            widths[order],
        )
        ngram_codes = (
            self._codes[starts + np.minimum(offset, widths - 1)]
            for offset in range(width)
        )
        self._first_item, self._item_count = find_runs(hashes, widths, *ngram_codes)
        self._hashes, self._starts, self._widths = (
            values[self._first_item] for values in (hashes, starts, widths)
        )
        self._distinct_widths = np.unique(widths).tolist()

        # Prefilter on the hash prefix to reject nearly all n-grams without a binary search.
        prefix_bits = min(len(hashes).bit_length() + 8, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, np.bool_)
        self._present[self._hashes >> self._shift] = True

    def _occurrences(self, words: Words) -> Iterator[np.ndarray]:
        """Yield verified matches as two-row arrays: start word indices, then benchmark n-gram indices."""
        rolling_hash = RollingHash(words.hashes())
        yield np.zeros((2, 0), np.int64)
        for width in self._distinct_widths:
            hashes = rolling_hash.every(width)
            starts = np.flatnonzero(
                self._present.take((hashes >> self._shift).view(np.int64))
            )
            low, high = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, ngram_idx = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            is_candidate = (self._widths[ngram_idx] == width) & (
                words.text_of(starts) == words.text_of(starts + width - 1)
            )
            starts, ngram_idx = starts[is_candidate], ngram_idx[is_candidate]
            expected = self._vocabulary.take(
                self._codes[
                    concat_ranges(self._starts[ngram_idx], self._widths[ngram_idx])
                ]
            )
            is_equal = pc.equal(
                words.strings(concat_ranges(starts, self._widths[ngram_idx])), expected
            )
            yield np.stack([starts, ngram_idx])[
                :,
                is_equal.to_numpy(zero_copy_only=False).reshape(-1, width).all(axis=1),
            ]

    def scan(
        self, texts: pa.Array, known_spans: pa.Array | None = None
    ) -> pa.StructArray:
        """Find benchmark n-gram matches in each text. Words in ``known_spans`` also count as hits."""
        words = _normalize_words(texts)
        starts, ngram_idx = np.concatenate(list(self._occurrences(words)), axis=1)
        hit_mask = range_mask(starts, starts + self._widths[ngram_idx], len(words))
        if known_spans is not None:
            text_idx, *span_bounds = unnest(known_spans, "start_byte", "end_byte")
            hit_mask |= range_mask(
                *np.searchsorted(
                    words.starts, words.texts.bounds[text_idx] + span_bounds
                ),
                len(words),
            )

        order = np.argsort(starts)
        text_idx = words.text_of(starts[order])
        ngram_idx = ngram_idx[order]
        items_by_text = [np.zeros(0, np.int64)] * len(texts)
        for run_start, count in zip(*find_runs(text_idx)):
            unique_idx = np.unique(ngram_idx[run_start : run_start + count])
            items_by_text[text_idx[run_start]] = np.unique(
                self._items[
                    concat_ranges(
                        self._first_item[unique_idx], self._item_count[unique_idx]
                    )
                ]
            )
        return to_struct_array(
            n_words=words.counts,
            n_hit=group_sums(hit_mask, words.bounds),
            item_ids=to_list_array(
                np.array([len(items) for items in items_by_text]),
                self._item_ids.take(np.concatenate(items_by_text)),
            ),
            hit_spans=spans_from_words(words, hit_mask, "benchmark"),
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct benchmark items into shards of at most ``shard_bytes`` plus one item."""
    items = measure(
        benchmark.select(
            *to_aliased_columns(item_id="CAST(item_id AS STRING)", text=TEXT)
        ).distinct(),
        store,
    )
    num_shards, size_expr = (
        items.total_bytes // shard_bytes + 1,
        "16 + octet_length(concat_ws('', item_id, text))",
    )
    while True:
        shard_id = expr(f"pmod(xxhash64(item_id, text), {num_shards})")
        shard_sizes = items.rows.groupBy(shard_id).agg(
            *to_aliased_columns(load=f"sum({size_expr}) - max({size_expr})")
        )
        if num_shards == 1 or shard_sizes.filter(f"load > {shard_bytes}").isEmpty():
            return [items.rows.filter(shard_id == i) for i in range(num_shards)]
        num_shards *= 2


def _scan_shard(
    docs: DataFrame, shard: DataFrame, width: int, *known_span_cols: str
) -> DataFrame:
    broadcast_index = broadcast(
        docs.sparkSession, BenchmarkNgramIndex(shard.toArrow(), width)
    )
    return annotate(
        docs,
        lambda *columns: broadcast_index.value.scan(*columns),
        _SCHEMA,
        *known_span_cols,
    )


def _scan_shards_sequentially(
    docs: DataFrame, shards: list[DataFrame], width: int
) -> DataFrame:
    """Materialize the sparse hits of all but the last shard, keyed by text digest, and merge them in the last scan."""
    digest_col, items_col, spans_col = (
        unique_column_name(docs, f"known_{name}")
        for name in ("digest", "items", "spans")
    )
    hit_cols = to_aliased_columns(
        **{digest_col: "sha2(text, 256)", items_col: "item_ids", spans_col: "hit_spans"}
    )
    shard_hits = [
        store(
            _scan_shard(docs, shard, width)
            .filter("n_hit > 0")
            .select(*hit_cols)
            .distinct()
        )
        for shard in shards[:-1]
    ]
    aggregations = to_aliased_columns(
        **{
            column: f"flatten(collect_list({column}))"
            for column in (items_col, spans_col)
        }
    )
    known_hits = (
        reduce(DataFrame.union, shard_hits).groupBy(digest_col).agg(*aggregations)
    )
    scanned = _scan_shard(
        docs.join(known_hits, expr(f"sha2(text, 256) = {digest_col}"), "left"),
        shards[-1],
        width,
        spans_col,
    )
    return scanned.withColumns(
        to_column_map(item_ids=f"concat(item_ids, coalesce({items_col}, array()))")
    ).drop(*known_hits.columns)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    max_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans``, ``contaminated`` and ``kept_text`` (hits removed).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters
    (case-insensitive) and non-ASCII characters. Each item yields its n-grams of ``width`` words, or
    a single n-gram if it is shorter. A word is a hit if a matching n-gram covers it. A document is
    contaminated if it has any hits and they make up at least ``max_percent`` percent of its words.

    ``item_ids`` are deduplicated and sorted as strings. Items with a null id still match but are not
    listed. A null text in either input has no words. A benchmark larger than ``shard_bytes`` is
    broadcast in shards, which takes one pass over the documents per shard and gives the same result.
    """
    shards = _shard_benchmark(benchmark, shard_bytes)
    scanned = (
        _scan_shard(docs, shards[0], width)
        if len(shards) == 1
        else _scan_shards_sequentially(docs, shards, width)
    )
    result_cols = to_column_map(
        item_ids="sort_array(array_distinct(array_compact(item_ids)))",
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {max_percent} * n_words",
        kept_text=replace_spans("hit_spans"),
    )
    return scanned.withColumns(result_cols)
