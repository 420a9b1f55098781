"""Relationships between pending files: duplicates, shared documents, run order and independent groups."""

from math import ceil

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, lit, to_aliased_columns
from ledgerloom.operators.billing import parse_detail_records
from ledgerloom.operators.graphs import connected_components, longest_path_lengths
from ledgerloom.operators.scale import (
    MeasuredFrame,
    null_safe_join,
    measure,
    running_count,
)
from ledgerloom.operators.suspense import IS_CLEARING
from ledgerloom.settings import Codes
from ledgerloom.sources.scratch import materialize

FILES_PER_BLOCK = 10_000

_ARRIVAL_ORDER = "struct(received_at, file_name)"


def _find_fingerprint_duplicates(files: DataFrame) -> DataFrame:
    """Return files that share a ``fingerprint``, with the earliest file in each set as ``original_file``."""
    content_key = ["fingerprint", "feed", "record_count"]
    originals = files.groupBy(*content_key).agg(
        *to_aliased_columns(
            original_file=f"min({_ARRIVAL_ORDER}).file_name", copies="count(*)"
        )
    )
    return null_safe_join(files, originals.filter("copies > 1"), content_key)


def find_resent_files(records: DataFrame) -> DataFrame:
    """Return files that are record-for-record duplicates of an earlier file in the same ``feed``.

    A cheap, order-independent checksum rules out most files without shuffling any records. For the
    remaining candidates, each record is hashed with its position and the hashes are summed into a 240-bit
    fingerprint. Both are computed in parallel, regardless of file size or the number of duplicates.
    """
    file_key = ["feed", "file_name"]

    def compute_fingerprints(df: DataFrame, fingerprint_expr: str) -> MeasuredFrame:
        agg_cols = to_aliased_columns(
            received_at="max(received_at)",
            record_count="count(*)",
            fingerprint=fingerprint_expr,
        )
        return measure(df.groupBy(*file_key).agg(*agg_cols))

    checksums = compute_fingerprints(records, "bit_xor(xxhash64(record_text))")
    candidate_records = checksums.attach(
        records,
        _find_fingerprint_duplicates(checksums.rows),
        file_key,
        "left_semi",
        spread_by="ordinal",
    )
    hashed_records = running_count(
        candidate_records, "record_no", per=file_key
    ).withColumns(to_column_map(digest="sha2(record_no || ':' || record_text, 256)"))
    digest_sums = (
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(28,0)))"
        for start in (1, 16, 31, 46)
    )
    duplicates = _find_fingerprint_duplicates(
        compute_fingerprints(
            hashed_records, f"concat_ws(' ', {', '.join(digest_sums)})"
        ).rows
    )
    return duplicates.filter("file_name <> original_file").select(
        *file_key, "original_file", "record_count"
    )


def _documents_by_file(details: DataFrame) -> DataFrame:
    return (
        details.filter("doc_key IS NOT NULL")
        .groupBy("doc_key", "file_name")
        .agg(*to_aliased_columns(line_count="count(*)"))
    )


def find_file_overlaps(details: DataFrame, files: MeasuredFrame) -> DataFrame:
    """Return documents billed in multiple accepted files, which could double-spend a balance."""
    accepted_files = files.rows.filter("accepted").select("file_name", "received_at")
    return (
        files.attach(
            _documents_by_file(details),
            accepted_files,
            ["file_name"],
            spread_by="doc_key",
        )
        .groupBy("doc_key")
        .agg(
            *to_aliased_columns(
                file_count="count(*)",
                line_count="sum(line_count)",
                first_file=f"min({_ARRIVAL_ORDER}).file_name",
                last_file=f"max({_ARRIVAL_ORDER}).file_name",
            )
        )
        .filter("file_count > 1")
    )


def _assign_file_blocks(
    file_order: DataFrame,
    file_documents: DataFrame,
    num_blocks: int,
    files_per_block: int,
) -> DataFrame:
    """Assign each file a ``block``. Small connected components stay in one block; large ones get dedicated blocks."""
    min_files = file_documents.groupBy("doc_key").agg(
        *to_aliased_columns(low="min(file_name)")
    )
    edges = (
        null_safe_join(file_documents, min_files, ["doc_key"])
        .filter("file_name <> low")
        .selectExpr("file_name AS high", "low")
    )
    roots = connected_components(edges.distinct()).selectExpr(
        "high AS file_name", "low"
    )
    with_roots = materialize(
        file_order.join(roots, "file_name", "left").withColumns(
            to_column_map(low="coalesce(low, file_name)")
        )
    )
    partitioned = null_safe_join(
        with_roots, with_roots.groupBy("low").count(), ["low"]
    ).repartitionByRange(num_blocks, "low", "place")
    block_expr = f"IF(count <= {files_per_block}, pmod(xxhash64(low), {num_blocks}), xxhash64(low, spark_partition_id()))"
    return materialize(
        partitioned.selectExpr("file_name", "place", f"{block_expr} AS block")
    )


def _with_previous_file(file_documents: DataFrame, num_blocks: int) -> DataFrame:
    """Add the sort key (``previous``) and block (``parent_block``) of the preceding file with the same document."""
    file_documents = file_documents.selectExpr(
        "*", "lag(place) OVER (PARTITION BY doc_key, block ORDER BY place) AS previous"
    )
    if num_blocks == 1:
        return file_documents.withColumns(to_column_map(parent_block="block"))
    block_predecessors = (
        file_documents.groupBy("doc_key", "block")
        .agg(*to_aliased_columns(place="max(place)"))
        .selectExpr(
            "doc_key",
            "block",
            "lag(struct(place, block)) OVER (PARTITION BY doc_key ORDER BY place) AS last",
        )
        .filter("last IS NOT NULL")
    )
    parent_cols = to_column_map(
        previous="coalesce(previous, last.place)",
        parent_block="nvl2(previous, block, last.block)",
    )
    return file_documents.join(
        block_predecessors, ["doc_key", "block"], "left"
    ).withColumns(parent_cols)


def schedule_waves(
    records: DataFrame, files: MeasuredFrame, files_per_block: int = FILES_PER_BLOCK
) -> DataFrame:
    """Schedule accepted files into waves so that files sharing a document run in arrival order.

    A file depends on every earlier file it shares a document with. Dependencies are transitive, so linking
    only to the immediate predecessor for each document gives the same waves without a pairwise join.
    """
    num_blocks = max(1, ceil(files.count / files_per_block))
    file_order = files.rows.filter("accepted").selectExpr(
        "file_name", f"{_ARRIVAL_ORDER} AS place", "0 AS block"
    )
    file_documents = files.attach(
        _documents_by_file(parse_detail_records(records)),
        file_order,
        ["file_name"],
        spread_by="doc_key",
    )
    if num_blocks > 1:
        file_document_keys = materialize(file_documents.select("file_name", "doc_key"))
        file_order = _assign_file_blocks(
            file_order, file_document_keys, num_blocks, files_per_block
        )
        file_documents = files.attach(
            file_document_keys, file_order, ["file_name"], spread_by="doc_key"
        )
    grouped_dependencies = _with_previous_file(file_documents, num_blocks).groupBy(
        "block", "place", "previous", "parent_block"
    )
    dependencies = materialize(
        grouped_dependencies.agg(*to_aliased_columns(documents="count(*)"))
    )
    edges = dependencies.filter("previous IS NOT NULL").selectExpr(
        "block",
        "place",
        "parent_block",
        "place.file_name AS node",
        "previous.file_name AS parent",
    )
    waves = longest_path_lengths(edges, num_blocks).withColumnRenamed(
        "node", "file_name"
    )
    dependency_summary = dependencies.groupBy("place.file_name").agg(
        *to_aliased_columns(
            waits_for="max(previous).file_name", documents="sum(documents)"
        )
    )
    return (
        file_order.join(dependency_summary, "file_name", "left")
        .join(waves, "file_name", "left")
        .selectExpr(
            "file_name",
            "coalesce(depth, 1) AS wave",
            "waits_for",
            "coalesce(documents, 0) AS document_count",
        )
    )


def group_linked_files(
    records: DataFrame, files: MeasuredFrame, codes: Codes
) -> DataFrame:
    """Group accepted files that are linked by a shared document, or by a deposit and its clearing.

    Files sharing a link key (``tie``) are connected to that key's minimum file name, avoiding pairwise edges.
    """
    accepted_files = files.rows.filter("accepted").select("file_name", "detail_count")
    is_deposit = f"tcode <=> {lit(codes.suspense)}"
    # A link key connects its files only if it has a clearing and a deposit; a shared document counts as both.
    links_expr = f"""array(
        struct('document ' || doc_key AS tie, true AS clears, true AS deposits),
        struct('schedule ' || schedule_number AS tie, {IS_CLEARING} AS clears, {is_deposit} AS deposits))"""
    flag_aggs = to_aliased_columns(
        clears="bool_or(clears)", deposits="bool_or(deposits)"
    )
    links = (
        parse_detail_records(records)
        .selectExpr("file_name", f"inline({links_expr})")
        .filter("tie IS NOT NULL AND (clears OR deposits)")
        .groupBy("tie", "file_name")
        .agg(*flag_aggs)
    )
    links = files.attach(
        links, accepted_files, ["file_name"], "left_semi", spread_by="tie"
    )
    min_files = links.groupBy("tie").agg(
        *flag_aggs, *to_aliased_columns(low="min(file_name)", holders="count(*)")
    )
    min_files = min_files.filter("clears AND deposits AND holders > 1").select(
        "tie", "low"
    )
    edges = (
        null_safe_join(links, min_files, ["tie"])
        .filter("file_name <> low")
        .selectExpr("file_name AS high", "low")
        .distinct()
    )
    roots = connected_components(edges).withColumnRenamed("high", "file_name")
    members = accepted_files.join(
        files.for_join(roots), "file_name", "left"
    ).selectExpr("file_name", "coalesce(low, file_name) AS group_file", "detail_count")
    group_totals = members.groupBy("group_file").agg(
        *to_aliased_columns(group_files="count(*)", group_lines="sum(detail_count)")
    )
    return null_safe_join(members, files.for_join(group_totals), ["group_file"]).drop(
        "detail_count"
    )
