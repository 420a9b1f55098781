"""Token alignment between two tokenizers, e.g. for distilling a model into one with a different vocabulary.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. The byte offsets where both end a
token split a text into *groups*. The last A token and last B token of a group form a *link*.

Many groups consist of one A token and one B token with identical bytes. The *identity map* precomputes
that B token for each A token, so these exact links are counted in a dense vector indexed by A id and
only the vectors are shuffled. The remaining, inexact links are shuffled as id pairs.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from ledgerloom.functions.sql import to_aliased_columns
from ledgerloom.llm import broadcast
from ledgerloom.llm.arrays import (
    Texts,
    counts_to_offsets,
    group_sums,
    to_list_array,
    counts_to_group_ids,
    to_struct_array,
)
from ledgerloom.llm.frames import slice_batches, flat_map_documents, quoted, store
from ledgerloom.llm.packing import Encoder

# Each task's count vector is split into rows of this many entries, so the vectors can be summed in parallel.
VECTOR_BLOCK_SIZE = 1024
# A task aggregates and flushes its buffer of inexact links when it reaches this size.
MAX_BUFFERED_LINKS = 1 << 21

_ID_BITS = 32
# Separator after an id in the formatted groups: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


def _byte_level_token_bytes(config: dict) -> list[bytes]:
    """Return the bytes of each token id. Printable Latin-1 encodes itself; other bytes are encoded from U+0100 up."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    vocab = config["model"]["vocab"].items()
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _sentencepiece_token_bytes(sp: SentencePieceProcessor, token_id: int) -> bytes:
    piece = sp.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if sp.is_byte(token_id)
        else piece.replace("\u2581", " ").encode()
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


class Vocabulary:
    """Mapping from token id to bytes. Ids are packed little-endian, in 16 bits if they all fit and 32 otherwise."""

    def __init__(self, token_bytes: list[bytes]):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.id_type = np.dtype("<u2" if len(token_bytes) <= 1 << 16 else "<u4")

    def __len__(self) -> int:
        return len(self.spellings)

    def spells(
        self, ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        """Return a mask of the texts whose tokens decode to exactly the original bytes."""
        decoded = Texts.of(self.spellings.take(ids))
        is_equal = pc.equal(
            _to_binary_array(decoded.data, decoded.bounds[offsets]),
            texts.cast(pa.large_binary()),
        )
        return is_equal.to_numpy(zero_copy_only=False)

    def pack(
        self, ids: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
    ) -> pa.LargeBinaryArray:
        counts = np.diff(offsets)
        packed = ids[np.repeat(keep_mask, counts)].astype(self.id_type)
        return _to_binary_array(
            packed, counts_to_offsets(counts * keep_mask) * self.id_type.itemsize
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffers = Texts.of(packed)
        return (
            buffers.data.view(self.id_type).astype(np.int64),
            buffers.bounds // self.id_type.itemsize,
        )


@dataclass(frozen=True)
class TokenizedBatch:
    """One tokenizer's output: token ``ids``, per-text offsets (``bounds``) and each group's ``last`` token index."""

    ids: np.ndarray
    bounds: np.ndarray
    last: np.ndarray

    @property
    def linked(self) -> np.ndarray:
        return self.ids[self.last]

    @property
    def group_sizes(self) -> np.ndarray:
        return np.diff(self.last, prepend=-1)


@dataclass(frozen=True)
class AlignmentGroups:
    """A batch's alignment groups, with their end byte offsets (``ends``) and per-text group offsets (``bounds``)."""

    a: TokenizedBatch
    b: TokenizedBatch
    ends: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Tokenizers A and B, with an ``identity`` map from each A id to the B id with the same bytes (-1 if none).

    The tokenizer files are read on the driver. They default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, byte_level_file: str | None = None, sentencepiece_file: str | None = None
    ):
        def read_file(path: str | None, default_name: str) -> bytes:
            return Path(
                path or Path(os.environ["TOKENIZER_DIR"], default_name)
            ).read_bytes()

        config = json.loads(read_file(byte_level_file, "byte_bpe_50k.json"))
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._encoder = Encoder(json.dumps(config))
        self._model = read_file(sentencepiece_file, "piece_bpe_32k.model")
        sp = SentencePieceProcessor(model_proto=self._model)
        bytes_a = _byte_level_token_bytes(config)
        bytes_b = [_sentencepiece_token_bytes(sp, i) for i in range(len(sp))]
        self.a = Vocabulary(bytes_a)
        self.b = Vocabulary(bytes_b)
        # B uses byte fallback only when it has no regular piece, so regular pieces take precedence.
        id_b_by_bytes = {
            bytes_b[i]: i for i in sorted(range(len(sp)), key=sp.is_byte, reverse=True)
        }
        self.identity = np.array(
            [id_b_by_bytes.get(token_bytes, -1) for token_bytes in bytes_a], np.int64
        )

    @property
    def most_pairs(self) -> int:
        """Upper bound on distinct links in any corpus: one token is a suffix of the other, and B may have it twice."""
        return int(2 * (self.a.lengths.sum() + self.b.lengths.sum()))

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _numerals(self) -> pa.LargeStringArray:
        token_ids = range(max(len(self.a), len(self.b)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS],
            pa.large_string(),
        )

    def encode(self, strings: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the packed A and B ids for each text. Both are empty if either tokenizer fails to round-trip it."""
        texts = strings.fill_null("").to_pylist()
        prefixed = pa.array([text and f" {text}" for text in texts], pa.large_string())
        pieces = pa.array(map(self._pieces.encode, texts), pa.large_list(pa.uint32()))
        tokens_a = self._encoder.encode(prefixed)
        tokens_b = (pieces.values.to_numpy(), pieces.offsets.to_numpy())
        is_lossless = self.a.spells(*tokens_a, prefixed) & self.b.spells(
            *tokens_b, prefixed
        )
        return self.a.pack(*tokens_a, is_lossless), self.b.pack(*tokens_b, is_lossless)

    def groups(self, batch: pa.RecordBatch) -> AlignmentGroups:
        """Compute alignment groups. Both sides decode to the same bytes, so the whole batch can be split at once."""
        (ids_a, offsets_a), (ids_b, offsets_b) = self.a.unpack(
            batch["ids_a"]
        ), self.b.unpack(batch["ids_b"])
        ends_a = np.cumsum(self.a.lengths[ids_a])
        ends_b = np.cumsum(self.b.lengths[ids_b])
        boundary_counts = np.zeros(ends_a.max(initial=0) + 1, np.uint8)
        boundary_counts[ends_a] = 1
        boundary_counts[ends_b] += 1
        last_a, last_b = (
            np.flatnonzero(boundary_counts[ends] == 2) for ends in (ends_a, ends_b)
        )
        sides = TokenizedBatch(ids_a, offsets_a, last_a), TokenizedBatch(
            ids_b, offsets_b, last_b
        )
        return AlignmentGroups(
            *sides, ends_a[last_a], np.searchsorted(last_a, offsets_a)
        )

    def listing(self, groups: AlignmentGroups) -> pa.LargeStringArray:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = groups.a, groups.b
        indices_a = a.ids * len(_SEPARATORS)
        indices_b = b.ids * len(_SEPARATORS)
        indices_a[a.last] += _SEPARATORS.index("|")
        indices_b[b.last] += _SEPARATORS.index(";")
        indices_b[np.unique(b.bounds)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        interleaved = np.empty(len(a.ids) + len(b.ids), np.int64)
        interleaved[
            np.arange(len(a.ids)) + np.repeat(b.last + 1 - b.group_sizes, a.group_sizes)
        ] = indices_a
        interleaved[np.arange(len(b.ids)) + np.repeat(a.last + 1, b.group_sizes)] = (
            indices_b
        )
        formatted = Texts.of(self._numerals.take(interleaved))
        return Texts(formatted.data, formatted.bounds[a.bounds + b.bounds]).strings()


def encode_with_both_tokenizers(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``doc_id`` and the packed ``ids_a`` and ``ids_b`` for each document. Materialize the result to reuse it.

    B prepends a space to the text, so one is added for A too. Special token strings are treated as plain
    text. A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it,
    as B does for U+2581. Each row is a separate document, including duplicates and rows with a null id.
    All other columns are dropped.
    """
    pair_bc = broadcast(docs.sparkSession, pair)

    def encode_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.StructArray:
        ids_a, ids_b = pair_bc.value.encode(texts)
        return to_struct_array(doc_id=doc_ids, ids_a=ids_a, ids_b=ids_b)

    return flat_map_documents(
        docs,
        encode_batch,
        "doc_id BIGINT, ids_a BINARY, ids_b BINARY",
        col("doc_id").cast("bigint"),
    )


def _map_with_schema(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
) -> DataFrame:
    """Apply ``func``, which yields dicts of columns, to each partition. Missing schema columns are null-filled."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            n_rows = len(next(iter(columns.values())))
            yield pa.record_batch(
                {f.name: columns.get(f.name, pa.nulls(n_rows, f.type)) for f in fields}
            ).cast(fields)

    return df.mapInArrow(map_partition, schema)


def build_token_groups(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per group: ``doc_id``, its byte range in the space-prefixed text, and its A and B ids."""
    pair_bc = broadcast(encoded_df.sparkSession, pair)

    def explode_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "ids_a"):
            groups = pair_bc.value.groups(batch)
            doc_indices = counts_to_group_ids(np.diff(groups.bounds))
            byte_offsets = np.concatenate([[0], groups.ends])
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start_byte": byte_offsets[:-1]
                - byte_offsets[groups.bounds[doc_indices]],
                "end_byte": byte_offsets[1:] - byte_offsets[groups.bounds[doc_indices]],
                "ids_a": to_list_array(groups.a.group_sizes, groups.a.ids),
                "ids_b": to_list_array(groups.b.group_sizes, groups.b.ids),
            }

    schema = "doc_id BIGINT, start_byte BIGINT, end_byte BIGINT, ids_a ARRAY<INT>, ids_b ARRAY<INT>"
    return _map_with_schema(
        encoded_df.select("doc_id", "ids_a", "ids_b"), schema, explode_groups
    )


def project_token_values(
    encoded_df: DataFrame, pair: TokenizerPair, column: str = "values_a"
) -> DataFrame:
    """Project per-token values, such as a teacher's log-probabilities, from A tokens onto B tokens.

    ``column`` holds an array with one value per A token. Each group's sum is distributed over its B tokens
    in proportion to byte length, preserving group and document totals. Returns one row per document,
    with ``doc_id`` and the arrays ``ids_b`` and ``values_b``. ``values_b`` is null if the input array is
    null or has the wrong length. A null element produces NaN for its own group only.
    """
    pair_bc = broadcast(encoded_df.sparkSession, pair)

    def project_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "ids_a"):
            groups = pair_bc.value.groups(batch)
            inputs = batch["given"]
            a, b = groups.a, groups.b
            is_valid = pc.list_value_length(inputs).fill_null(-1).to_numpy() == np.diff(
                a.bounds
            )
            values_a = np.zeros(len(a.ids))
            values_a[np.repeat(is_valid, np.diff(a.bounds))] = (
                inputs.filter(is_valid).flatten().fill_null(np.nan).to_numpy()
            )
            per_byte = np.bincount(
                counts_to_group_ids(a.group_sizes), values_a
            ) / np.diff(groups.ends, prepend=0)
            values_b = to_list_array(
                np.diff(b.bounds),
                np.repeat(per_byte, b.group_sizes) * pair_bc.value.b.lengths[b.ids],
            )
            yield {
                "doc_id": batch["doc_id"],
                "ids_b": to_list_array(np.diff(b.bounds), b.ids),
                "values_b": values_b.take(
                    pa.array(np.arange(len(is_valid)), mask=~is_valid)
                ),
            }

    input_df = encoded_df.select(
        "doc_id",
        "ids_a",
        "ids_b",
        *to_aliased_columns(given=f"CAST({quoted(column)} AS ARRAY<DOUBLE>)"),
    )
    return _map_with_schema(
        input_df,
        "doc_id BIGINT, ids_b ARRAY<INT>, values_b ARRAY<DOUBLE>",
        project_partition,
    )


def _count_links_per_partition(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return partial counts per partition: exact links as count vector blocks, and inexact links by id pair."""
    pair_bc = broadcast(encoded_df.sparkSession, pair)

    def aggregate_links(keys: list[np.ndarray]) -> dict:
        unique_keys, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *keys]), return_counts=True
        )
        return {
            "id_a": unique_keys >> _ID_BITS,
            "id_b": unique_keys & (1 << _ID_BITS) - 1,
            "count": counts,
        }

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        identity = pair_bc.value.identity
        inexact_keys = []
        n_blocks = -(-len(identity) // VECTOR_BLOCK_SIZE)
        exact_counts = np.zeros(n_blocks * VECTOR_BLOCK_SIZE, np.int64)
        for groups in map(pair_bc.value.groups, slice_batches(batches, "ids_a")):
            # Linked tokens with identical bytes also share a start offset, so they make up the entire group.
            linked_a = groups.a.linked
            linked_b = groups.b.linked
            is_exact = identity[linked_a] == linked_b
            exact_counts += np.bincount(linked_a[is_exact], minlength=len(exact_counts))
            inexact_keys.append(linked_a[~is_exact] << _ID_BITS | linked_b[~is_exact])
            if sum(map(len, inexact_keys)) >= MAX_BUFFERED_LINKS:
                yield aggregate_links(inexact_keys)
                inexact_keys = []
        yield aggregate_links(inexact_keys)
        yield {
            "block": np.arange(n_blocks),
            "vector": to_list_array(np.full(n_blocks, VECTOR_BLOCK_SIZE), exact_counts),
        }

    schema = "id_a INT, id_b INT, count BIGINT, block INT, vector ARRAY<BIGINT>"
    return _map_with_schema(
        encoded_df.select("ids_a", "ids_b"), schema, count_partition
    )


def count_links(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return the corpus ``count`` of each (``id_a``, ``id_b``) link. ``exact`` flags links in the identity map."""
    identity = pair.identity

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(
            (-(-len(identity) // VECTOR_BLOCK_SIZE), VECTOR_BLOCK_SIZE), np.int64
        )
        for batch in batches:
            np.add.at(
                totals,
                batch["block"].to_numpy(),
                batch["vector"].flatten().to_numpy().reshape(-1, VECTOR_BLOCK_SIZE),
            )
        ids_a = np.flatnonzero(totals)
        yield {"id_a": ids_a, "id_b": identity[ids_a], "count": totals.ravel()[ids_a]}

    partials_df = store(_count_links_per_partition(encoded_df, pair))
    vectors_df = (
        partials_df.where("block IS NOT NULL")
        .select("block", "vector")
        .repartition("block")
    )
    exact_df = _map_with_schema(
        vectors_df, "id_a INT, id_b INT, count BIGINT", sum_vectors
    )
    inexact_df = (
        partials_df.where("block IS NULL")
        .groupBy("id_a", "id_b")
        .agg(*to_aliased_columns(count="sum(count)"))
    )
    return exact_df.selectExpr("*", "true AS exact").unionByName(
        inexact_df.selectExpr("*", "false AS exact")
    )


def find_best_matches(counts: DataFrame) -> DataFrame:
    """Return the most frequent ``id_a`` and its ``share`` for each linked ``id_b``, breaking ties by lowest id."""
    aggs = to_aliased_columns(
        id_a="min_by(id_a, struct(-count, id_a))",
        count="max(count)",
        share="max(count) / sum(count)",
    )
    return counts.groupBy("id_b").agg(*aggs)


class _LinkCountTable:
    """In-memory lookup of :func:`count_links` results: exact links are indexed by A id, others use binary search."""

    def __init__(self, counts: DataFrame, pair: TokenizerPair):
        table = (
            counts.select("id_a", "id_b", "count").limit(pair.most_pairs + 1).toArrow()
        )
        if len(table) > pair.most_pairs:
            raise ValueError("These are not the link counts of this pair of tokenizers")
        table = table.sort_by([("id_a", "ascending"), ("id_b", "ascending")])
        ids_a, ids_b, link_counts = (
            column.to_numpy().astype(np.int64) for column in table.columns
        )
        is_exact = pair.identity[ids_a] == ids_b
        self._identity = pair.identity
        self._exact = np.zeros(len(pair.a), np.int64)
        self._exact[ids_a[is_exact]] = link_counts[is_exact]
        # Append a sentinel key larger than all others, so searchsorted always returns a valid index.
        self._keys = np.append(
            ids_a[~is_exact] << _ID_BITS | ids_b[~is_exact], np.iinfo(np.int64).max
        )
        self._counts = np.append(link_counts[~is_exact], 0)
        self.highest = np.zeros(len(pair.b), np.int64)
        np.maximum.at(self.highest, ids_b, link_counts)

    def counts_of(self, ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
        counts = self._exact[ids_a]
        inexact_indices = np.flatnonzero(self._identity[ids_a] != ids_b)
        keys = ids_a[inexact_indices] << _ID_BITS | ids_b[inexact_indices]
        positions = np.searchsorted(self._keys, keys)
        counts[inexact_indices] = np.where(
            self._keys[positions] == keys, self._counts[positions], 0
        )
        return counts


def score_alignment(
    encoded_df: DataFrame, pair: TokenizerPair, counts: DataFrame
) -> DataFrame:
    """Score each document by how common its links are in the corpus-level ``counts``.

    Returns one row per document: ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``count_sum`` (total corpus count of its links), ``n_best`` (links with the highest count for their B id,
    including ties) and ``groups`` as a string. Documents without tokens get zeros and an empty string. Links
    missing from ``counts`` count as 0 and are never best. The broadcast size is bounded by the vocabularies.
    """
    lookups_bc = broadcast(
        encoded_df.sparkSession, (pair, _LinkCountTable(counts, pair))
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        tokenizers, count_table = lookups_bc.value
        for batch in slice_batches(batches, "ids_a"):
            groups = tokenizers.groups(batch)
            linked_b = groups.b.linked
            n_groups = np.diff(groups.bounds)
            link_counts = count_table.counts_of(groups.a.linked, linked_b)
            yield {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(groups.a.bounds),
                "n_b": np.diff(groups.b.bounds),
                "n_groups": n_groups,
                "n_links": n_groups,
                "n_best": group_sums(
                    (link_counts == count_table.highest[linked_b]) & (link_counts > 0),
                    groups.bounds,
                ),
                "count_sum": group_sums(link_counts, groups.bounds),
                "groups": tokenizers.listing(groups),
            }

    metrics_ddl = ", ".join(
        f"{name} BIGINT"
        for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    )
    return _map_with_schema(
        encoded_df.select("doc_id", "ids_a", "ids_b"),
        f"doc_id BIGINT, {metrics_ddl}, groups STRING",
        score_partition,
    )
