"""Publishing is atomic and never modifies existing data files."""

from types import SimpleNamespace

import pytest

from ledgerloom import Warehouse
from ledgerloom.sources.scratch import get_checkpoint_folder
from ledgerloom.sources.warehouse import Append, ConcurrentPublishError, Merge, Replace
from tests.support.plans import physical_plan
from tests.support.tables import collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"VALUES {', '.join(map(str, pairs))} AS t(id, value)"
    )


def test_appends_merges_and_replacements_apply_in_order(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(
        "first", {"a": Append(rows((1, "x"), (2, "x"))), "b": Append(rows((1, "x")))}
    )
    earlier = Warehouse(spark, str(tmp_path))
    warehouse.publish(
        "second",
        {"a": Merge(rows((2, "y"), (3, "y")), ["id"]), "b": Replace(rows((7, "y")))},
    )
    warehouse.publish(
        "third", {"a": Append(rows((3, "z"))), "b": Append(rows((8, "z")))}
    )

    latest = Warehouse(spark, str(tmp_path))
    assert collect_sorted(latest.table("a")) == [(1, "x"), (2, "y"), (3, "y"), (3, "z")]
    assert collect_sorted(latest.table("b")) == [(7, "y"), (8, "z")]
    assert collect_sorted(earlier.table("a")) == [(1, "x"), (2, "x")]


def test_initial_tables_remain_registered_after_first_publish(
    spark, warehouse_of, rows
):
    warehouse = warehouse_of(journals=[{"batch_id": 7}])
    warehouse.publish("job", {"a": Append(rows((1, "x")))})
    assert collect_sorted(
        Warehouse(spark, warehouse.root).table("journals"), "batch_id"
    ) == [7]


def test_failed_write_publishes_nothing(spark, tmp_path, rows):
    failing_df = rows((1, "x")).selectExpr("raise_error('bad row') IS NULL AS id")
    with pytest.raises(Exception, match="bad row"):
        Warehouse(spark, str(tmp_path)).publish(
            "job", {"good": Append(rows((1, "x"))), "bad": Append(failing_df)}
        )
    assert Warehouse(spark, str(tmp_path)).find("good") is None


@pytest.mark.parametrize("appends_between", [False, True])
def test_repeated_merges_add_no_joins_to_read_plan(
    spark, tmp_path, rows, appends_between
):
    warehouse = Warehouse(spark, str(tmp_path))
    expected = {0: "old", -1: "old"}
    warehouse.publish("job", {"a": Append(rows(*expected.items()))})
    for n in range(1, 6):
        if appends_between:
            warehouse.publish("job", {"a": Append(rows((100 + n, "appended")))})
            expected[100 + n] = "appended"
        upserts = {0: f"version {n}", n: "new"}
        warehouse.publish("job", {"a": Merge(rows(*upserts.items()), ["id"])})
        expected |= upserts

    assert "Join" not in physical_plan(warehouse.table("a"))
    assert collect_sorted(warehouse.table("a")) == sorted(expected.items())
    assert collect_sorted(warehouse.last_written("a")) == sorted(upserts.items())


def test_merge_copies_initial_rows_once_then_rewrites_only_affected_partitions(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        journals=[{"header_id": n << 16, "batch_id": 0} for n in range(10)]
    )
    initial_df = warehouse.table("journals")

    def make_journal(number, batch_id):
        id_exprs = f"{number << 16}L AS header_id", f"{batch_id}L AS batch_id"
        return initial_df.limit(1).selectExpr(*id_exprs, *initial_df.columns[2:])

    warehouse.publish(
        "job", {"journals": Append(make_journal(10, 1).union(make_journal(11, 1)))}
    )
    warehouse.publish(
        "job",
        {
            "journals": Merge(
                make_journal(3, 2).union(make_journal(11, 2)), ["header_id"]
            )
        },
    )
    files_before = set(warehouse.table("journals").inputFiles())
    assert warehouse.publish(
        "job", {"journals": Merge(make_journal(4, 3), ["header_id"])}
    ) == {"journals": 1}

    latest_df = Warehouse(spark, warehouse.root).table("journals")
    assert [row[1] for row in collect_sorted(latest_df, "header_id", "batch_id")] == [
        0,
        0,
        0,
        2,
        3,
        0,
        0,
        0,
        0,
        0,
        1,
        2,
    ]
    assert (
        not files_before & set(initial_df.inputFiles())
        and len(files_before - set(latest_df.inputFiles())) == 1
    )
    assert 3 in collect_sorted(warehouse.written_since("journals", 2), "batch_id")
    assert (
        collect_sorted(warehouse.as_of(1).table("journals"), "batch_id")
        == [0] * 10 + [1] * 2
    )
    with pytest.raises(ValueError, match="64 buckets"):
        Warehouse(spark, warehouse.root, buckets=8)


def test_publishes_in_one_transaction_commit_atomically(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))

    def run_transaction(source_table):
        with warehouse.together("job") as metadata:
            warehouse.publish("first", {"a": Append(rows((1, "x")))})
            assert Warehouse(spark, str(tmp_path)).find("a") is None
            metadata["copied"] = warehouse.publish(
                "second", {"b": Append(warehouse.table(source_table))}
            )

    with pytest.raises(KeyError):
        run_transaction("missing")
    run_transaction("a")
    latest = Warehouse(spark, str(tmp_path))
    assert (latest.version, latest.table("a").count(), latest.notes) == (
        1,
        1,
        {"copied": {"b": 1}},
    )


def test_concurrent_jobs_conflict_only_on_shared_tables(spark, tmp_path, rows):
    first, unrelated, reader = (Warehouse(spark, str(tmp_path)) for _ in range(3))
    assert reader.find("a") is None
    first.publish("first", {"a": Append(rows((1, "x")))})
    unrelated.publish("unrelated", {"b": Append(rows((2, "x")))})
    with pytest.raises(ConcurrentPublishError):
        reader.publish("reader", {"c": Append(rows((3, "x")))})

    latest = Warehouse(spark, str(tmp_path))
    assert (latest.table("a").count(), latest.table("b").count(), latest.find("c")) == (
        1,
        1,
        None,
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))
