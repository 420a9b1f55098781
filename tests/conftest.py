import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.warehouse import Warehouse
from tests.support import random_tables
from tests.support.plans import with_frame_recording
from tests.support.tables import write_tables


def _get_published_frames(warehouse, job, changes):
    return [change.rows for change in changes.values()]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    df_class = type(session.range(1))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            with_frame_recording(df_class.checkpoint, lambda df: [df]),
        )
        patch.setattr(
            Warehouse,
            "publish",
            with_frame_recording(Warehouse.publish, _get_published_frames),
        )
        yield session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(spark, tmp_path_factory):
    """Small random tables with many nulls, blanks, duplicates, ties and orphaned foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        **random_tables.generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def contested_folder(spark, tmp_path_factory):
    """Mostly valid random lines and files, skewed toward a few documents."""
    return write_tables(
        tmp_path_factory.mktemp("contested"), **random_tables.contested(seed=1)
    )


@pytest.fixture(scope="session")
def folders(sample_folder, hostile_folder, contested_folder):
    return {
        "sample": sample_folder,
        "hostile": hostile_folder,
        "contested": contested_folder,
    }


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Factory that writes the given rows, with defaults for any omitted master data, and returns the folder."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def warehouse_of(spark, tables, tmp_path_factory):
    """Factory that creates a warehouse seeded with the given rows."""
    return lambda **rows: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), tables(**rows)
    )


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run ``check`` for all cases of a parametrized test in a thread pool, and report the current case's result.

    Small queries leave most cores idle, so running them concurrently speeds up the suite considerably.
    """
    futures = {}

    def run_cases(test_request, check):
        if test_request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is test_request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                futures.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        futures[test_request.node].result()

    return run_cases


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Inject one failure just before or after a manifest write, optionally skipping some writes first."""

    def inject_failure(after_publishing=False, skipping=0):
        create_text = HadoopFolder.create_text
        call_counter = count()

        def restore():
            monkeypatch.setattr(HadoopFolder, "create_text", create_text)

        def failing_create_text(folder, name, text):
            if next(call_counter) < skipping:
                return create_text(folder, name, text)
            restore()
            if after_publishing:
                create_text(folder, name, text)
            raise OSError("stopped")

        monkeypatch.setattr(HadoopFolder, "create_text", failing_create_text)
        return restore

    return inject_failure
