import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import packing
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "\x1c",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "12",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def definitions():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return [
        (tokenizer_dir / name).read_text(encoding="utf-8")
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    ]


@pytest.mark.parametrize("number", [0, 1])
def test_encoder_with_word_cache_matches_tokenizer_ids(
    definitions, monkeypatch, number
):
    monkeypatch.setattr(packing, "CACHED_WORDS", 200)
    encoder = packing.Encoder(definitions[number])
    tokenizer = Tokenizer.from_str(definitions[number])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_piece_lengths_are_binary_decomposition_of_token_count():
    doc_indices, lengths = packing.split_into_binary_pieces(
        np.array([1, 1024, 2048 + 512 + 3]), 1024
    )
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 1024),
        (2, 1024),
        (2, 1024),
        (2, 512),
        (2, 2),
        (2, 1),
    ]


def test_written_buckets_round_trip_all_documents(spark, definitions, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text("south", n_words, n_words)
            for n_words in (5, 300, 900, 30_000)
        ),
    ]
    packing.write_buckets(
        packing.assign_sequence_ids(
            packing.decompose_documents(make_df(spark, enumerate(texts)))
        ),
        f"{tmp_path}/out",
    )
    pieces = spark.read.parquet(f"{tmp_path}/out").orderBy("sequence_id").collect()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    assert [piece.length for piece in pieces] == sorted(
        piece.length for piece in pieces
    )

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_str(definitions[0])
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id]) and 1024 % piece.length == 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, "<u4", piece.length
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)]]
)
def test_treats_each_row_as_separate_document(spark, rows):
    pieces_df = packing.decompose_documents(make_df(spark, rows))
    single_partition_rows, multi_partition_rows = (
        packing.assign_sequence_ids(pieces_df.repartition(n)).collect() for n in (1, 3)
    )
    assert (
        len({piece.sequence_id for piece in single_partition_rows})
        == len(single_partition_rows)
        == len(rows)
    )
    assert set(single_partition_rows) == set(multi_partition_rows)


def test_assign_sequence_ids_preserves_other_columns_and_overwrites_existing_id(spark):
    pieces_df = packing.decompose_documents(make_df(spark, [(1, "a b c")])).selectExpr(
        "*", "'own' AS lane", "'own' AS `a.b c`"
    )
    first_pass_df = packing.assign_sequence_ids(pieces_df)
    second_pass_df = packing.assign_sequence_ids(first_pass_df)
    assert (
        second_pass_df.columns == [*pieces_df.columns, "sequence_id"]
        and second_pass_df.collect() == first_pass_df.collect()
    )
    assert {(row.lane, row["a.b c"]) for row in second_pass_df.collect()} == {
        ("own", "own")
    }
