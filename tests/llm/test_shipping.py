"""Test that broadcast objects work on executors without the package installed."""

import subprocess
import sys

import pyarrow as pa

from ledgerloom.llm import broadcast
from ledgerloom.llm.decontamination import BenchmarkNgramIndex

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["ledgerloom"] = None
print(pickle.load(open(sys.argv[1], "rb")).scan(pyarrow.array(["a b c"])).field("n_hit")[0])
"""


def test_broadcast_object_unpickles_without_package(spark):
    broadcast_index = broadcast(
        spark, BenchmarkNgramIndex(pa.table({"item_id": ["1"], "text": ["b c"]}), 2)
    )
    assert (
        subprocess.check_output(
            [
                sys.executable,
                "-c",
                UNPICKLE_WITHOUT_PACKAGE_SCRIPT,
                broadcast_index._path,
            ],
            text=True,
        )
        == "2\n"
    )
