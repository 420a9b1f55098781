"""Build training sequences that need no padding and never cross document boundaries.

Each document is split into pieces with power-of-two lengths, following the binary representation of
its token count. Each piece is one sequence. Sequences are bucketed by length, and each batch is
sampled from a single bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.functions.sql import to_column_map
from ledgerloom.llm import broadcast
from ledgerloom.llm.arrays import (
    Texts,
    Words,
    counts_to_offsets,
    build_byte_table,
    dictionary_encode,
    counts_to_group_ids,
    to_struct_array,
)
from ledgerloom.llm.frames import flat_map_documents, quoted, unique_column_name

# Number of distinct words whose token ids a worker caches across tasks (about 90 MB).
CACHED_WORDS = 1_500_000

_LANES = 1 << 16
_POSITION_BITS = 48
_WORDS_PER_TEXT = 200
_WORD_BREAK_BYTES = build_byte_table((0x0A, 0x0A), (0x20, 0x20))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether tokens never span a word and its trailing whitespace, as in plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    matches_whitespace = (
        t["lstrip"] or t["rstrip"] or any(map(str.isspace, t["content"]))
        for t in config["added_tokens"]
    )
    is_lossless = not config["normalizer"] and all(
        byte in config["model"]["vocab"] for byte in ByteLevel.alphabet()
    )
    subword_affixes = (
        config["model"].get(name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    return (
        is_plain_byte_level
        and is_lossless
        and not any(matches_whitespace)
        and not any(subword_affixes)
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed that follows non-whitespace."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[1:-1] = texts.flags(_WORD_BREAK_BYTES)[1:] & (data[:-1] > 0x20)
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data > 0x7F))
    is_boundary[non_ascii_ends + 1] = ~np.isin(
        data[non_ascii_ends - 1].astype(np.int64) << 8 | data[non_ascii_ends],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = _splits_at_word_boundaries(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel with the maximum hash, which keeps lookups in bounds."""
        self._words, self._ids = pa.array([""], pa.large_string()), pa.array(
            [[]], pa.large_list(pa.uint32())
        )
        self._hashes, self._entries = ~np.zeros(1, np.uint64), np.zeros(1, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(t.content.encode())
            for token_id, t in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _encode_whole(self, texts: Texts) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encode([text])[0].ids for text in texts.strings().to_pylist()),
            self._ids.type,
        )

    def _encode_words(self, strings: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated batches, then split the token ids by byte offset.

        Words are only concatenated where the pre-tokenizer would split them again.
        """
        words = Texts.of(strings)
        is_batch_boundary = ~np.isin(
            words.bounds,
            _find_word_boundaries(Texts(words.data, words.bounds[[0, -1]])),
        )
        is_batch_boundary[::_WORDS_PER_TEXT] = is_batch_boundary[-1] = True
        ids = self._encode_whole(
            Texts(words.data, words.bounds[is_batch_boundary])
        ).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), words.bounds),
            ids,
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.LargeListArray:
        """Look up token ids by word hash, checking for collisions. Cache misses are encoded and stored."""
        if len(self._words) > CACHED_WORDS:
            self._forget()
        words = Texts.of(vocabulary)
        hashes = Words(
            words, words.bounds[:-1], words.bounds[1:], np.arange(len(words.bounds))
        ).hashes()
        order = np.argsort(hashes)
        hashes = hashes[order]
        vocabulary = vocabulary.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), vocabulary))
        entries[misses] = len(self._words) + np.arange(len(misses))

        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(vocabulary.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        return self._ids.take(entries[np.argsort(order)])

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without special tokens, and the offsets that delimit each text."""
        texts = Texts.of(strings)
        if not self._by_words:
            ids = self._encode_whole(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_boundaries = _find_word_boundaries(texts)
        codes, vocabulary = dictionary_encode(
            Texts(texts.data, word_boundaries).strings()
        )
        ids = self._ids_of(vocabulary).take(codes)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_boundaries, texts.bounds)],
        )


def split_into_binary_pieces(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece.

    A document's ``max_length`` pieces come first, followed by one piece per set bit of the remainder.
    """
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] &= 1
    return counts_to_group_ids(piece_counts.sum(axis=1)), np.repeat(
        np.tile(lengths, len(token_counts)), piece_counts.ravel()
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two pieces, one per output row.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``
    (little-endian unsigned 32-bit integers); other columns are dropped. ``end_id`` is appended to
    every document, so a null or empty text yields one piece of length 1. Each input row is treated
    as a separate document, even if it is a duplicate or has a null id.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the machine that submits the job. It
    defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoder = broadcast(docs.sparkSession, Encoder(path.read_text(encoding="utf-8")))

    def decompose_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.StructArray:
        ids, doc_offsets = encoder.value.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        token_counts = np.diff(doc_offsets) + 1
        doc_idx, lengths = split_into_binary_pieces(token_counts, max_length)
        piece_offsets = counts_to_offsets(lengths)
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(),
            len(lengths),
            [None, *map(pa.py_buffer, (4 * piece_offsets, ids))],
        )
        return to_struct_array(
            doc_id=doc_ids.take(doc_idx),
            start=piece_offsets[:-1] - counts_to_offsets(token_counts)[doc_idx],
            length=lengths,
            doc_tokens=token_counts[doc_idx],
            token_ids=packed_ids,
        )

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY"
    return flat_map_documents(
        docs, decompose_batch, schema, col("doc_id").cast("bigint"), batch_bytes=2 << 20
    )


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Add a unique ``sequence_id`` that orders sequences by length bucket, shortest first.

    The order within a bucket is pseudorandom but deterministic, so adjacent ids form a training
    batch. Each bucket is hash-partitioned into shards with interleaved ids, which leaves gaps but
    avoids an upfront count and a global sort. Duplicate rows get distinct ids. An existing
    ``sequence_id`` is replaced, and all other columns are preserved regardless of name.
    """
    pieces = pieces.drop("sequence_id")
    shard_col = unique_column_name(pieces, "lane")
    row_hash = f"xxhash64({', '.join(map(quoted, pieces.columns))})"
    row_index = f"row_number() OVER (PARTITION BY length, {shard_col} ORDER BY {row_hash}, doc_id, start) - 1L"
    bucket_offset = (
        f"shiftleft(CAST(bit_count(length - 1) AS BIGINT), {_POSITION_BITS})"
    )
    sharded_df = pieces.withColumns(
        to_column_map(**{shard_col: f"pmod({row_hash}, {_LANES})"})
    )
    return sharded_df.withColumns(
        to_column_map(
            sequence_id=f"{bucket_offset} + ({row_index}) * {_LANES} + {shard_col}"
        )
    ).drop(shard_col)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new directory as Parquet, partitioned by ``length``."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)
