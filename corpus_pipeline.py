"""Five-stage pipeline that converts raw documents into training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Reads ``documents`` and ``benchmark`` from the TABLES directory and writes the sequences to a new
OUTPUT directory, with one subdirectory per sequence length. Every stage except the last preserves
its input columns, regardless of their names, and empty input produces empty output. Texts are never
truncated. Nulls in columns other than ``doc_id``, ``text`` and ``lang`` do not affect the result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import to_column_map
from ledgerloom.llm import decontamination, language, lines, near_duplicates, packing
from ledgerloom.llm.frames import attach_sparse, store
from ledgerloom.llm.queries import documents, read
from ledgerloom.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct of all columns, so operators cannot overwrite the originals."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS row")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters, or in which no language covers at least half of the words.

    The model is trained on the input's ``lang`` labels. Without labels, every document containing a letter is kept.
    Null and empty texts are dropped. Rows are not dropped for having a null ``lang`` or id, or for being duplicates.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    scored_df = language.identify_languages(_wrap_row(docs), model)
    return scored_df.filter(f"lang_score >= {MIN_LANGUAGE_SCORE}").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines, frequent lines and runs of lines, and drop documents with no remaining lines.

    A near-duplicate is also dropped if only its edited lines would remain, as the next stage could not detect it.
    ``n_chars`` is recomputed for modified texts. Rows with a null or empty text or a null id are kept.
    Duplicate rows have the same lines removed.
    """
    cleaned_df = lines.remove_repeated_lines(_wrap_row(docs)).filter(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    cleaned_df, origin_col = attach_sparse(
        cleaned_df, lines.find_edited_copies(docs), "origin_id"
    )
    cleaned_df = cleaned_df.filter(f"{origin_col} IS NULL OR n_removed_lines = 0")
    updates = to_column_map(
        text="kept_text",
        n_chars="IF(n_removed_lines > 0, length(kept_text), row.n_chars)",
    )
    row = cleaned_df["row"]
    for name in updates.keys() & set(docs.columns):
        row = row.withField(name, updates[name])
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (similarity threshold 0.8, five-word shingles).

    Duplicate rows are reduced to one. Rows with no words or a null id are never clustered with other rows.
    """
    return near_duplicates.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Each row is evaluated independently, including duplicates and rows with a null id.
    """
    flagged_df = decontamination.find_contamination(
        _wrap_row(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null id.
    """
    return packing.assign_sequence_ids(packing.decompose_documents(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packing.write_buckets(run(build_session(), arguments.tables), arguments.output)
