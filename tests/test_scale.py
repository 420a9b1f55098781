"""Skewed keys are distributed across tasks, and long file dependency chains resolve in few passes."""

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import lit

from ledgerloom.operators import billing, documents, file_relations, graphs, scale
from ledgerloom.operators.derivation import with_spending_year
from ledgerloom.operators.graphs import connected_components
from ledgerloom.queries.balances import age_open_receivables
from ledgerloom.queries.balances_sql import OPEN_RECEIVABLES
from ledgerloom.queries.files_sql import FILE_WAVES
from ledgerloom.queries.snapshot import RUN, Snapshot
from tests.support.plans import physical_plan
from tests.support.tables import (
    assert_matches_sql,
    make_billing_file,
    make_detail,
    make_inbound_records,
    make_line,
    period,
    collect_sorted,
)


def test_null_safe_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 1000) AS key"
    )
    joined = scale.null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).filter("id + count = 30000")
    assert list(map(tuple, joined.collect())) == [(0, None, 30_000)]
    assert "skew=true" in physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, settings, monkeypatch, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(scale, "PIECE_ROWS", 50)
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "-id AS value")
    joined = scale.salted_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted(joined) == collect_sorted(
        skewed_df.join(lookup_df, "key", how).select(*joined.columns)
    )
    assert max(Counter(collect_sorted(joined, "spark_partition_id()")).values()) < 1300


def test_broadcasts_only_dataframes_within_size_threshold(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scale, "BROADCAST_BYTES", 1000)
    narrow, wide = (
        scale.measure(spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text"))
        for width in (1, 500)
    )
    assert "Broadcast" in physical_plan(spark.range(5).join(narrow.for_join(), "id"))
    assert "Broadcast" not in physical_plan(spark.range(5).join(wide.for_join(), "id"))


def test_key_set_too_large_to_broadcast_prefilters_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(scale, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scale, "FILTER_WORDS", 256)
    keys = scale.measure(spark.range(0, 50_000, 20))
    candidate_ids = collect_sorted(keys.prefilter(spark.range(50_000), ["id"]), "id")
    assert set(range(0, 50_000, 20)) <= set(candidate_ids)
    assert len(candidate_ids) == len(set(candidate_ids)) < keys.count + 50_000 / 10
    assert sorted(
        candidate_ids + collect_sorted(keys.sieve(spark.range(50_000), ["id"])[1], "id")
    ) == list(range(50_000))


def test_large_document_is_aggregated_in_chunks_and_error_propagates_to_all_lines(
    spark, tables
):
    template_line = Snapshot(
        spark, tables(ledger_lines=[make_line("050", 1)])
    ).interface.drop("line_id", "record_status")
    lines = template_line.selectExpr("*", "explode(sequence(1L, 50000L)) AS line_id")
    lines = lines.selectExpr("*", "IF(line_id = 49999, 'E', 'N') AS record_status")
    groups = documents.propagate_errors(documents.aggregate_line_groups(lines))
    assert max(collect_sorted(groups, "line_count")) <= 4096
    assert collect_sorted(
        documents.apply_group_results(lines, groups).groupBy("record_status").count()
    ) == [("E", 50_000)]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    results = [
        collect_sorted(
            scale.with_new_ids(
                spark.range(0, 9000, 1, partitions), "new", ["id"], lit(500)
            )
        )
        for partitions in (1, 5)
    ]
    assert results[0] == results[1]
    ids = {new_id for _, new_id in results[0]}
    assert len(ids) == 9000 and min(ids) > 500


@pytest.mark.parametrize("task_bytes", [graphs.TASK_BYTES, 0])
def test_connected_components_of_shuffled_chains(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(graphs, "TASK_BYTES", task_bytes)
    nodes = list(range(300))
    Random(3).shuffle(nodes)
    chains = nodes[:200], nodes[200:]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    roots = connected_components(
        spark.sql(f"VALUES {', '.join(map(str, edges))} AS t(high, low)")
    )
    assert collect_sorted(roots) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("task_bytes", [graphs.TASK_BYTES, 0])
def test_connected_components_of_long_chain(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(graphs, "TASK_BYTES", task_bytes)
    roots = connected_components(
        spark.range(1, 20_000).selectExpr("id AS high", "id - 1 AS low")
    )
    assert collect_sorted(roots.groupBy("low").count()) == [(0, 19_999)]


@pytest.mark.parametrize("files_per_block", [file_relations.FILES_PER_BLOCK, 9])
def test_schedule_waves_handles_long_dependency_chains(spark, tables, files_per_block):
    rng = Random(5)
    files = {
        f"{rng.random()}.txt": make_billing_file(
            *(
                make_detail("050", 1, document_number=f"D{rng.randrange(9)}")
                for _ in range(2)
            )
        )
        for _ in range(40)
    }
    folder = tables(inbound_records=make_inbound_records(files))
    records = Snapshot(spark, folder).records("BILLING")
    waves = file_relations.schedule_waves(
        records, scale.measure(billing.validate_files(records)), files_per_block
    )
    assert_matches_sql(waves, FILE_WAVES, folder)
    assert max(collect_sorted(waves, "wave")) > 15


def test_independent_file_groups_are_traversed_in_parallel(spark, tables, monkeypatch):
    walk_calls, original_walk = [], graphs._walk
    monkeypatch.setattr(
        graphs, "_walk", lambda edges: walk_calls.append(edges) or original_walk(edges)
    )
    files = {
        f"{n}.txt": make_billing_file(
            make_detail("050", 1, document_number=f"D{n % 10}")
        )
        for n in range(40)
    }
    folder = tables(inbound_records=make_inbound_records(files))
    records = Snapshot(spark, folder).records("BILLING")
    waves = file_relations.schedule_waves(
        records, scale.measure(billing.validate_files(records)), files_per_block=4
    )
    assert_matches_sql(waves, FILE_WAVES, folder)
    assert len(walk_calls) == 1 and walk_calls[0].select("block").distinct().count() > 4


def test_running_count_handles_sparse_ids_with_nested_blocks(spark, monkeypatch):
    monkeypatch.setattr(scale, "PIECE_ROWS", 10)
    records = spark.range(500).selectExpr(
        "id", "'one' AS file_name", "id * id * 1000003 AS block", "0 AS ordinal"
    )
    assert collect_sorted(
        scale.running_count(records, "record_no"), "id", "record_no"
    ) == [(n, n + 1) for n in range(500)]


def test_same_day_files_are_numbered_in_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(scale, "PIECE_ROWS", 3)
    files = {
        f"{9 - number}.txt": make_billing_file(
            make_detail("050", 1), make_detail("050", 2)
        )
        for number in range(10)
    }
    snapshot = Snapshot(spark, tables(inbound_records=make_inbound_records(files)))
    file_results = scale.measure(billing.validate_files(snapshot.records("BILLING")))
    assert (
        max(
            collect_sorted(
                scale.assign_range_blocks(file_results, "received_at")
                .groupBy("block")
                .count(),
                "count",
            )
        )
        <= 3
    )
    lines = billing.stage_lines(
        snapshot.records("BILLING"), file_results, snapshot.master, RUN, 1, lit(0)
    )
    assert collect_sorted(lines, "line_id", "file_name") == list(
        enumerate((name for name in files for _ in range(2)), 1)
    )


def test_receivables_that_span_blocks_are_settled_in_order(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(scale, "PIECE_ROWS", 20)
    assert_matches_sql(
        age_open_receivables(spark, sample_folder), OPEN_RECEIVABLES, sample_folder
    )


def test_open_ended_period_is_not_exploded_into_days(spark, tables):
    periods = [
        period(2024, 9, "C"),
        period(2025, 3, "O"),
        {**period(2025, 10, "F"), "end_date": date.max},
    ]
    days = [
        date(2024, 8, 31),
        date(2024, 9, 30),
        date(2024, 10, 1),
        date(2025, 3, 1),
        date.max,
        None,
    ]
    snapshot = Snapshot(
        spark,
        tables(
            lookups=periods,
            ledger_lines=[
                make_line("050", 1, can_fy=1, expenditure_item_date=d) for d in days
            ],
        ),
    )
    result = with_spending_year(snapshot.ledger, snapshot.master)
    assert [year for _, year in collect_sorted(result, "line_id", "new_fy")] == [
        1,
        2024,
        1,
        2025,
        2026,
        1,
    ]
    assert "Generate" not in physical_plan(result)
