"""One entry point per operator, run on a folder of tables and reporting counts and digests instead of text."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import is_in, lit, to_aliased_columns
from ledgerloom.llm import (
    alignment,
    decontamination,
    filter_audit,
    language,
    lines,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    substrings,
    token_files,
)
from ledgerloom.llm.frames import store
from ledgerloom.operators.scale import estimate_table_bytes
from ledgerloom.sources.scratch import create_scratch_folder

# Holdout set: a quarter of the documents, excluded from model training.
IS_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 4 <=> 2)"

_MIN_SPLIT_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to split across all cores."""
    docs = read(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if estimate_table_bytes(docs) < cores * _MIN_SPLIT_BYTES
        else docs
    )


def _build_span_report(
    annotated: DataFrame, spans_col: str, core_kinds: list[str]
) -> DataFrame:
    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter({spans_col}.kind, kind -> kind = {lit(kind)})))"
        for kind in core_kinds
    }
    core_spans = serialize_spans(
        f"filter({spans_col}, span -> {is_in('span.kind', core_kinds)})"
    )
    return annotated.select(
        "doc_id",
        *to_aliased_columns(
            **counts,
            base_sha256=f"sha2({core_spans}, 256)",
            spans=serialize_spans(spans_col),
        ),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans, using a model fitted on the training split."""
    model = language.fit_language_model(
        read(spark, folder, "documents").filter(f"NOT {IS_HELD_OUT}")
    )
    return language.identify_languages(documents(spark, folder), model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "lang_score AS score",
        "bigint(size(lang_spans)) AS n_spans",
    )


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document; report word counts and a digest of the rest."""
    normalized_text = f"trim(regexp_replace(coalesce(kept_text, ''), {lit(r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]')}, ' '))"
    cleaned = substrings.remove_repeated_passages(
        documents(spark, folder), min_words=50
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into sequences of up to 1024 tokens, with a token id checksum. Each chunk fills its sequence."""
    chunks = packing.decompose_documents(documents(spark, folder), max_length=1024)
    checksummed = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
    )
    return packing.assign_sequence_ids(checksummed).selectExpr("*", "0L AS offset")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeat occurrences of long lines, frequent lines and three-line runs from each document."""
    cleaned = lines.remove_repeated_lines(documents(spark, folder))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_removed_lines", "kept_text AS text"
    )


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: counts and a digest for the core rules, and spans for all rules."""
    annotated = secret_scan.scan_secrets(documents(spark, folder))
    return _build_span_report(
        annotated, "secret_spans", [rule.kind for rule in secret_scan.CORE_RULES]
    )


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report personal data (PII) per document: counts and a digest for the core kinds, and spans for all kinds."""
    annotated = personal_data.find_personal_data(documents(spark, folder))
    return _build_span_report(
        annotated,
        "personal_spans",
        [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS],
    )


def report_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and pass/fail per document. ``base_failed`` flags rejections by count-based rules."""
    docs = documents(spark, folder)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.build_language_profiles(docs)
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "(failed_rule IN ('too_short', 'repetitive')) IS TRUE AS base_failed",
        "kept",
        "failed_rule",
        "char_distance",
        "word_distance",
    )


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matched items."""
    annotated = decontamination.find_contamination(
        documents(spark, folder), read(spark, folder, "benchmark")
    )
    item_cols = to_aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return annotated.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 0.85 on four-word shingles."""
    grouped = near_duplicates.group_and_count_links(
        documents(spark, folder), width=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    labels = (
        read(spark, folder, "labels")
        .filter(f"NOT {IS_HELD_OUT}")
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality_classifier.fit_quality_model(
        read(spark, folder, "documents"), labels
    )
    return quality_classifier.score_quality(documents(spark, folder), model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "quality_score AS score",
        "int(quality_score >= 0.7) AS predicted",
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = alignment.TokenizerPair()
    encoded = store(
        alignment.encode_with_both_tokenizers(documents(spark, folder), tokenizers)
    )
    scored = alignment.score_alignment(
        encoded, tokenizers, alignment.count_links(encoded, tokenizers)
    )
    return scored.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )


def export_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files, then read them back to report each document's offset and token id checksum."""
    exported = token_files.write_token_files(
        documents(spark, folder), create_scratch_folder(spark), end_id=2
    )
    return exported.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def audit_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, good and toxic documents removed per source and step, for all 120 orderings of five common filters."""
    labels_by_doc = read(spark, folder, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        *to_aliased_columns(good="bool_or(quality = 1)", toxic="bool_or(toxic = 1)")
    )
    doc_stats = filter_audit.compute_document_stats(
        documents(spark, folder), "source"
    ).join(label_flags, "doc_id", "left")
    filters = filter_audit.COMMON_FILTERS
    loss_metrics = {"good_lost": "good", "toxic_lost": "toxic"}
    edges = filter_audit.audit_edges(
        doc_stats, filters, "coalesce(string(source), '')", loss_metrics
    )
    return filter_audit.expand_steps_by_order(
        edges, filter_audit.FilterLattice(list(filters))
    ).drop("filter")
