"""Exact deduplication of long passages across documents, using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is
a walk along these edges. The graph is compacted in two steps, following Chikhi, Limasset and Medvedev,
"Compacting de Bruijn graphs from sequencing data quickly and in low memory" (2016):

1. Consecutive edges with the same minimizer (the shorter n-gram with the lowest hash) form one path.
   Identical paths are joined to their first occurrence as a unit. Identical edges have the same
   minimizer, so the graph can branch between documents only where different paths share a minimizer.
   Only those paths are exploded into edges, which are joined individually.
2. Duplicate paths and edges that are adjacent in both a document and their source are
   merged into one non-branching span.

Each span is then verified against the words at its source position and removed only if they match.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.llm.arrays import (
    RollingHash,
    Words,
    range_mask,
    group_sums,
    concat_ranges,
    find_runs,
    to_struct_array,
    unnest,
)
from ledgerloom.llm.frames import (
    annotate,
    attach,
    flat_map_documents,
    salt_by_weight,
    select_keyed_texts,
    store,
    with_first_occurrence,
)
from ledgerloom.llm.spans import SPANS_TYPE, replace_spans, spans_from_words
from ledgerloom.operators.scale import null_safe_join, measure

# Spans read per task from one source document; sources with more are salted across several tasks.
SPANS_PER_READ = 1000

_ROW_KEY_COLUMNS = ["doc_id", "variant"]
_POSITION_SCHEMA = "doc_id BIGINT, variant INT, start INT"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_paths(
    k: int, texts: pa.Array, doc_ids: pa.Array, variants: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    rolling_hash = RollingHash(words.hashes())
    minimizer_width = max(1, 2 * k // 5)
    text_idx, start = words.windows(k)
    minimizers = _sliding_minimum(
        rolling_hash.every(minimizer_width), k - minimizer_width + 1
    )[start]
    run_starts, edge_counts = find_runs(text_idx, minimizers)
    text_idx = text_idx[run_starts]
    start = start[run_starts]
    return to_struct_array(
        doc_id=doc_ids.take(text_idx),
        variant=variants.take(text_idx),
        start=start - words.bounds[text_idx],
        edges=edge_counts,
        minimizer=minimizers[run_starts].view(np.int64),
        label=rolling_hash.at(start, edge_counts + k - 1).view(np.int64),
    )


def _extract_edges(
    k: int, texts: pa.Array, doc_ids: pa.Array, variants: pa.Array, paths: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    text_idx, path_starts, edge_counts, minimizer = unnest(
        paths, "start", "edges", "minimizer"
    )
    text_idx = np.repeat(text_idx, edge_counts)
    start = concat_ranges(path_starts, edge_counts)
    return to_struct_array(
        doc_id=doc_ids.take(text_idx),
        variant=variants.take(text_idx),
        start=start,
        edges=np.ones_like(start),
        minimizer=np.repeat(minimizer, edge_counts),
        label=RollingHash(words.hashes())
        .at(words.bounds[text_idx] + start, k)
        .view(np.int64),
    )


def _hash_word_runs(
    words: Words, run_starts: np.ndarray, counts: np.ndarray
) -> list[bytes]:
    """Return the SHA-256 digest of each run of words, with whitespace normalized."""
    data = words.texts.data
    byte_ranges = zip(words.starts[run_starts], words.stops[run_starts + counts - 1])
    return [
        hashlib.sha256(b" ".join(data[start:stop].tobytes().split())).digest()
        for start, stop in byte_ranges
    ]


def _hash_source_spans(
    texts: pa.Array, doc_ids: pa.Array, variants: pa.Array, spans: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    text_idx, start, length = unnest(spans, "start", "length")
    source = to_struct_array(
        doc_id=doc_ids.take(text_idx), variant=variants.take(text_idx), start=start
    )
    digests = pa.array(
        _hash_word_runs(words, words.bounds[text_idx] + start, length), pa.binary()
    )
    return to_struct_array(source=source, length=length, digest=digests)


def _verify_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    text_idx, start, length, source_digests = unnest(spans, "start", "length", "digest")
    first_word = words.bounds[text_idx] + start
    is_match = np.array(
        [
            actual == expected
            for actual, expected in zip(
                _hash_word_runs(words, first_word, length), source_digests
            )
        ],
        np.bool_,
    )
    is_removed = range_mask(
        first_word[is_match], (first_word + length)[is_match], len(words)
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=group_sums(is_removed, words.bounds),
        repeat_spans=spans_from_words(words, is_removed, "repeat"),
    )


def _join_text(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to their documents, filtering out unrequested documents before the shuffle."""
    requests = store(requests)
    requested_ids = measure(requests.select("doc_id"), store)
    return (
        requested_ids.prefilter(texts, ["doc_id"])
        .dropDuplicates(_ROW_KEY_COLUMNS)
        .join(requests, _ROW_KEY_COLUMNS)
    )


def _find_repeated_pieces(texts: DataFrame, k: int) -> DataFrame:
    """Return the paths and edges that also occur in a document with a smaller id, with their ``first`` occurrence."""
    schema = f"{_POSITION_SCHEMA}, edges INT, minimizer BIGINT, label BIGINT"
    dedup_keys = ["minimizer", "label"]
    paths = store(
        flat_map_documents(texts, partial(_extract_paths, k), schema, *_ROW_KEY_COLUMNS)
    )
    paths = store(
        with_first_occurrence(paths, dedup_keys, *_ROW_KEY_COLUMNS, "start", how="left")
    )

    original_paths = paths.filter("first IS NULL OR first.doc_id = doc_id")
    shared_minimizers = (
        original_paths.groupBy("minimizer")
        .agg(*to_aliased_columns(forked="min(doc_id) < max(doc_id)"))
        .filter("forked")
    )
    branching_paths = null_safe_join(
        original_paths, shared_minimizers, ["minimizer"]
    ).groupBy(*_ROW_KEY_COLUMNS)
    requests = branching_paths.agg(
        *to_aliased_columns(paths="collect_set(struct(start, edges, minimizer))")
    )
    edges = store(
        flat_map_documents(
            _join_text(texts, requests),
            partial(_extract_edges, k),
            schema,
            *_ROW_KEY_COLUMNS,
            "paths",
        )
    )
    return paths.unionByName(
        with_first_occurrence(edges, dedup_keys, *_ROW_KEY_COLUMNS, "start")
    ).filter("first.doc_id < doc_id")


def _merge_adjacent_pieces(pieces: DataFrame, k: int) -> DataFrame:
    """Merge pieces that are adjacent in both a document and its ``source`` into spans of ``length`` words."""
    alignment_keys = [*_ROW_KEY_COLUMNS, "source_id", "source_variant", "shift"]
    alignment_cols = to_aliased_columns(
        source_id="first.doc_id",
        source_variant="first.variant",
        shift="first.start - start",
    )
    # Gaps and islands: all pieces of one span have the same number of missing edges before them.
    island_id = to_column_map(
        missing=f"start + edges - sum(edges) OVER (PARTITION BY {', '.join(alignment_keys)} ORDER BY start)"
    )
    distinct_pieces = (
        pieces.select(*_ROW_KEY_COLUMNS, "start", "edges", *alignment_cols)
        .repartition(*_ROW_KEY_COLUMNS)
        .distinct()
    )
    span_groups = distinct_pieces.withColumns(island_id).groupBy(
        *alignment_keys, "missing"
    )
    source_expr = "struct(source_id AS doc_id, source_variant AS variant, min(start) + shift AS start)"
    merged = span_groups.agg(
        *to_aliased_columns(
            start="min(start)", length=f"sum(edges) + {k - 1}", source=source_expr
        )
    )
    return merged.select(*_ROW_KEY_COLUMNS, "start", "length", "source")


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``repeat_spans`` and ``kept_text`` (the text with those spans removed).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a run of
    ``min_words`` words that also occurs in the original text of a document with a smaller ``doc_id``.
    The first occurrence is therefore kept, as are repeats within a document or across rows with the same id.
    Null text has no words and stays null. Rows with a null id are unchanged and do not affect other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs)
    spans = store(
        _merge_adjacent_pieces(_find_repeated_pieces(texts, min_words), min_words)
    )

    salted_spans = salt_by_weight(
        spans.select("source.*", "length").distinct(),
        _ROW_KEY_COLUMNS,
        "1",
        SPANS_PER_READ,
        "start, length",
    )
    requests = salted_spans.groupBy(*_ROW_KEY_COLUMNS, "piece").agg(
        *to_aliased_columns(spans="collect_list(struct(start, length))")
    )
    digest_schema = f"source STRUCT<{_POSITION_SCHEMA}>, length BIGINT, digest BINARY"
    source_digests = flat_map_documents(
        _join_text(texts, requests),
        _hash_source_spans,
        digest_schema,
        *_ROW_KEY_COLUMNS,
        "spans",
    )
    candidates = spans.join(source_digests, ["source", "length"]).groupBy(
        *_ROW_KEY_COLUMNS
    )

    docs, candidates_col = attach(
        docs,
        store(
            candidates.agg(
                *to_aliased_columns(spans="collect_list(struct(start, length, digest))")
            )
        ),
        "spans",
    )
    verified = annotate(
        docs,
        _verify_spans,
        f"n_words BIGINT, n_removed BIGINT, repeat_spans {SPANS_TYPE}",
        candidates_col,
    )
    return verified.drop(candidates_col).withColumns(
        to_column_map(kept_text=replace_spans("repeat_spans"))
    )
