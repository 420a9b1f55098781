"""Test the queries on the sample tables against SQL, brute-force references and held-out labels."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support.plans import physical_plan
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def column(sample_folder):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample_folder}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


@pytest.fixture
def run(spark, sample_folder, texts):
    def run_query(query):
        rows = query(spark, sample_folder).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return rows

    return run_query


def sha256(parts, separator):
    return hashlib.sha256(separator.join(parts).encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_predicts_language_of_held_out_documents(run, column):
    rows = run(queries.predict_languages)
    langs = column("documents", "lang")
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_predicts_quality_of_held_out_documents(run, column):
    rows = run(queries.predict_quality)
    labels = column("labels", "quality")
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_quality_rules_match_brute_force_and_labels(run, texts, column):
    rows = run(queries.report_quality_rules)
    labels = column("labels", "quality")
    for row in rows:
        assert row[1:6] == brute_force.compute_text_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicate_passages, queries_sql.PASSAGES_REMOVED),
        (queries.report_contamination, queries_sql.CONTAMINATION),
        (queries.group_similar_documents, queries_sql.SIMILARITY_GROUPS),
    ],
    ids=["passages", "contamination", "groups"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    result_df = query(spark, sample_folder)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_line_deduplication_matches_brute_force(run, texts):
    expected = brute_force.deduplicate_lines(texts.items(), 3)
    assert {
        row.doc_id: brute_force.get_nonblank_lines(row.text)
        for row in run(queries.deduplicate_lines)
    } == expected


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.report_secrets, brute_force.core_secrets),
        (queries.report_personal_data, brute_force.core_personal_data),
    ],
)
def test_reported_spans_match_brute_force(run, texts, query, definition):
    for row in run(query):
        spans = [":".join(map(str, span)) for span in definition(texts[row.doc_id])]
        assert row.base_sha256 == sha256(spans, ",") and set(spans) <= set(
            row.spans.split(",")
        )
        for name in row.__fields__[1:-2]:
            assert row[name] == sum(
                span.startswith(name.removeprefix("n_")) for span in spans
            )


def test_personal_data_report_uses_no_python_udfs(spark, sample_folder):
    assert "Python" not in physical_plan(
        queries.report_personal_data(spark, sample_folder)
    )


def test_packed_chunks_match_tokenizer_output(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    chunks = queries.pack_documents(spark, sample_folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert (
        len({chunk.sequence_id for chunk in chunks})
        == len({chunk[:2] for chunk in chunks})
        == len(chunks)
    )
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        assert (checksum, doc_tokens, offset) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
            0,
        )
