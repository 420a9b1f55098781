"""Test that each pipeline stage removes exactly the bad records injected for that stage."""

import pytest

import corpus_pipeline
from tests.llm.support import make_df, generate_text

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BOILERPLATE = "\nthe thoring\nof wheding\nand stoughck"
BENCHMARK_ITEM = generate_text("north", 30, "benchmark")


def write_tables(spark, data_dir, rows):
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    original_store = corpus_pipeline.store

    def store_spy(rows):
        results.append(original_store(rows))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    return results


def test_injected_documents_are_removed_at_expected_stage(
    spark, tmp_path, stage_results
):
    clean_docs = {
        n: (generate_text(lang, 150, n), lang)
        for n, lang in enumerate(["north", "south", "east"] * 6)
    }
    clean_docs |= {
        18: (generate_text("north", 99, "first") + BOILERPLATE, None),
        19: (generate_text("south", 20_000, "long"), "south"),
    }
    clean_docs[None] = (generate_text("east", 60, "no id"), "east")
    body_text = generate_text("north", 99, "second")
    injected_texts = {
        20: None,
        21: "",
        22: "12 345 !!!",
        23: " ".join(
            generate_text(lang, 50, "mixed") for lang in ("north", "south", "east")
        ),
        30: clean_docs[0][0],
        31: body_text + BOILERPLATE,
        32: clean_docs[4][0].replace("\n", " edited\n", 2),
        40: clean_docs[1][0].replace("\n", " ") + " fin",
        50: f"{generate_text('north', 60, 'quoting')} {BENCHMARK_ITEM}",
    }
    documents = [
        *clean_docs.items(),
        (2, clean_docs[2]),
        *((n, (text, None)) for n, text in injected_texts.items()),
    ]
    rows = [
        (n, text, lang, None, text and len(text) or None)
        for n, (text, lang) in documents
    ]
    sequences = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows)
    ).collect()

    ids_by_stage = [
        {row.doc_id for row in stage_df.select("doc_id").collect()}
        for stage_df in stage_results
    ]
    assert [ids - set(clean_docs) for ids in ids_by_stage] == [
        {30, 31, 32, 40, 50},
        {31, 40, 50},
        {31, 50},
        {31},
        {31},
    ]
    assert all(
        stage_df.columns == make_df(spark, [], DOCUMENT_SCHEMA).columns
        for stage_df in stage_results[:-1]
    )
    retained_rows = stage_results[-2].select("doc_id", "text", "n_chars").collect()
    expected = {n: text for n, (text, _) in clean_docs.items()} | {31: body_text}
    assert sorted(map(tuple, retained_rows), key=str) == sorted(
        ((n, text, len(text)) for n, text in expected.items()), key=str
    )
    assert sum(row.length for row in sequences) == sum(
        row.doc_tokens for row in sequences if row.start == 0
    )


def test_corpus_without_language_labels_keeps_alphabetic_texts(spark):
    docs_df = make_df(
        spark,
        [(1, "é", None, None, 1), (2, "1", None, None, 1), (3, None, None, None, None)],
        DOCUMENT_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs_df, ""
        ).collect()
    ] == [1]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
        .select("token_ids")
        .collect()
        == []
    )
