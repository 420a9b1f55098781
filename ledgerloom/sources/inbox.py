"""Ingest fixed-width text files from a landing folder.

Each record has ``file_name``, ``received_at``, ``expected_batch``, ``record_text`` and a two-part
position. ``block`` orders the splits of a file and ``ordinal`` orders the records within a block,
so files of any size can be read and numbered in parallel.

A logical file consists of one or more stored objects and is read either completely or not at all.
Every rejected object gets a ``problem`` code:

* ``BAD_NAME``: the name starts with ``_`` or ``.``, contains a colon or marks a copy in progress.
  Spark cannot open such objects.
* ``UNREADABLE``: the read failed, for example on a corrupt archive.
* ``INCOMPLETE``: another piece of the same file is missing or was rejected.
* ``ALREADY_LOADED``: the object is new or modified, but its file has already been loaded.

The first three are retried and reported on every run until fixed; the last is reported once.

Objects are listed, validated and logged as a DataFrame. Spark's reader needs explicit paths, so
these are passed in bounded batches, and no other objects are opened.
"""

import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.functions.sql import to_column_map, first_label, lit, to_aliased_columns
from ledgerloom.operators.scale import MeasuredFrame, measure
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.scratch import materialize

DELIVERY_SCHEMA = """stored_as STRING, file_name STRING, piece INT, received_at TIMESTAMP_NTZ,
    expected_batch STRING, pieces INT"""

OBJECTS_PER_READ = 50_000
# Maximum bytes of text a task buffers per object when probing whether it is fully readable.
PROBED_BYTES = 64 << 20
# Larger objects are checked in one job each; this caps the number of concurrent jobs.
MAX_SINGLE_FILE_READS = 256

# A block number packs the byte offset into its low bits and the piece number into its high bits.
_OFFSET_BITS = 44

_STORED_AS_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS stored_as"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Names that Spark's file listing skips, as a glob and as a SQL predicate.
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_IS_HIDDEN = "(left(stored_as, 1) IN ('_', '.') OR endswith(stored_as, '._COPYING_'))"
_FAILED_READ_PATTERN = re.compile(
    r"FAILED_READ_FILE.*? while reading file \S*/([^\s/]+)\.\s"
)
_FILE_WINDOW = "OVER (PARTITION BY file_name)"


@dataclass(frozen=True)
class IngestResult:
    """The ingested ``records``, a log of the inspected ``objects``, and rejected and accepted object counts."""

    records: DataFrame
    objects: DataFrame
    refused: int
    taken: int


def _collect_object_names(objects: DataFrame) -> list[str]:
    return objects.select("stored_as").toArrow()["stored_as"].to_pylist()


def _find_failed_object(error: Exception, names: Collection[str]) -> str:
    """Return the object in ``names`` that caused a read failure. Re-raise any other error."""
    match = _FAILED_READ_PATTERN.search(str(error))
    if not match or unquote(match[1]) not in names:
        raise error
    return unquote(match[1])


@dataclass(frozen=True)
class Inbox:
    """A landing folder. Objects must be fully written before being moved in, and must not change during a job.

    ``deliveries`` is an optional delivery log matching ``DELIVERY_SCHEMA``, with one row per object
    in ``folder``. It records the feeder declared by the sender, the file's arrival time and, for
    multipart files, the object's ``piece`` number and the total number of ``pieces``. An object
    missing from the log is treated as a complete file, with its modification time as the arrival
    time. Zero-byte objects are treated as not yet delivered.
    """

    folder: str
    deliveries: DataFrame | None = None

    def subfolder(self, name: str) -> "Inbox":
        """Return the inbox for a subfolder, whose objects appear in the delivery log as ``<name>/<object>``."""
        deliveries = self.deliveries
        if deliveries is not None:
            in_subfolder = deliveries.filter(
                f"startswith(stored_as, {lit(f'{name}/')})"
            )
            deliveries = in_subfolder.withColumns(
                to_column_map(stored_as=f"substr(stored_as, {len(name) + 2})")
            )
        return Inbox(f"{self.folder}/{name}", deliveries)

    def hidden(self, spark: SparkSession) -> list[str]:
        """Return the names of the objects that Spark's file listing skips."""
        return HadoopFolder(spark, self.folder).filled_files(_HIDDEN_FILE_GLOB)

    def arrivals(
        self,
        spark: SparkSession,
        bytes_per_trigger: int,
        files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream new object names without reading content. Limit each trigger by file count if given, else by bytes."""
        limit_option = (
            "maxFilesPerTrigger" if files_per_trigger else "maxBytesPerTrigger"
        )
        reader = spark.readStream.option(
            limit_option, files_per_trigger or bytes_per_trigger
        ).schema(_BINARY_FILE_SCHEMA)
        # By default the file source ignores files more than a week older than the newest it has seen.
        return (
            reader.option("maxFileAge", "36500d")
            .load(self.folder, "binaryFile")
            .selectExpr(_STORED_AS_EXPR)
        )

    def _listed(self, spark: SparkSession) -> DataFrame:
        """List all objects with their delivery metadata. ``size`` is null for objects found only in the log."""
        metadata_exprs = (
            _STORED_AS_EXPR,
            "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
            "length AS size",
        )
        objects = (
            spark.read.format("binaryFile")
            .load(self.folder)
            .selectExpr(*metadata_exprs)
            .filter(f"NOT {_IS_HIDDEN}")
        )
        if hidden_names := self.hidden(spark):
            hidden_objects = spark.createDataFrame(
                pa.table({"stored_as": hidden_names})
            )
            objects = objects.union(
                hidden_objects.selectExpr("stored_as", "NULL", "0L")
            )
        if self.deliveries is None:
            defaults = to_column_map(
                piece="0", pieces="1", expected_batch="CAST(NULL AS STRING)"
            )
            return objects.withColumns(
                to_column_map(file_name="stored_as", received_at="modified_at")
                | defaults
            )
        return objects.join(self.deliveries, "stored_as", "full").withColumns(
            to_column_map(
                file_name="coalesce(file_name, stored_as)",
                received_at="coalesce(received_at, modified_at)",
            )
        )

    def waiting(
        self,
        spark: SparkSession,
        seen: DataFrame | None = None,
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Return pending objects with their file's ``arrived`` time and any ``problem`` detectable from metadata.

        ``seen`` lists loaded files by ``file_name``. A file counts as loaded permanently, unless it
        has a ``seen_until`` timestamp and was redelivered after it. ``known`` holds the ``objects``
        logged by earlier ingestion runs.
        """
        objects = self._listed(spark).withColumns(
            to_column_map(arrived=f"max(received_at) {_FILE_WINDOW}", loaded="false")
        )
        if seen is not None:
            cutoff_expr = "seen_until" if "seen_until" in seen.columns else "NULL"
            cutoffs = seen.groupBy("file_name").agg(
                *to_aliased_columns(
                    seen_until=f"max(coalesce({cutoff_expr}, {lit(datetime.max)}))"
                )
            )
            loaded_flag = to_column_map(loaded="(arrived <= seen_until) IS TRUE")
            objects = objects.join(cutoffs, "file_name", "left").withColumns(
                loaded_flag
            )
        if known is not None:
            processed = known.filter("problem IS NULL OR problem = 'ALREADY_LOADED'")
            processed = processed.selectExpr("stored_as AS name", "modified_at AS time")
            objects = objects.join(
                processed,
                expr("loaded AND stored_as = name AND modified_at = time"),
                "left_anti",
            )
        has_bad_name = f"({_IS_HIDDEN} OR contains(stored_as, ':'))"
        present_count = (
            f"count_if(size IS NOT NULL AND NOT {has_bad_name}) {_FILE_WINDOW}"
        )
        is_incomplete = f"{present_count} < greatest(count(*) {_FILE_WINDOW}, max(pieces) {_FILE_WINDOW})"
        problem_expr = first_label(
            ("BAD_NAME", has_bad_name),
            ("ALREADY_LOADED", "loaded"),
            ("INCOMPLETE", is_incomplete),
        )
        return objects.withColumns(to_column_map(problem=problem_expr)).filter(
            "size IS NOT NULL"
        )

    def _scan(
        self, spark: SparkSession, names: Collection[str], **options: str | int | bool
    ) -> DataFrame:
        paths = [
            f"{self.folder}/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", name)
            for name in names
        ]
        content_exprs = ("_metadata.file_block_start AS block", "value AS record_text")
        return (
            spark.read.options(**options)
            .text(paths)
            .selectExpr(_STORED_AS_EXPR, *content_exprs)
        )

    def _records(self, objects: MeasuredFrame, names: Collection[str]) -> DataFrame:
        """Read and materialize the records of the named objects.

        Spark's split boundaries depend on the number of executors available at the time, so the
        files are scanned only once to keep record positions stable for all downstream steps.
        """
        raw_records = self._scan(objects.rows.sparkSession, names).selectExpr(
            "*", "monotonically_increasing_id() AS ordinal"
        )
        metadata_columns = ("file_name", "received_at", "expected_batch")
        metadata = objects.rows.select("stored_as", "piece", *metadata_columns)
        enriched = objects.attach(
            raw_records, metadata, ["stored_as"], spread_by="block"
        )
        block_expr = f"shiftleft(CAST(coalesce(piece, 0) AS BIGINT), {_OFFSET_BITS}) + block AS block"
        return materialize(
            enriched.selectExpr(*metadata_columns, block_expr, "ordinal", "record_text")
        )

    def _probe(self, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the objects that fail within the first ``PROBED_BYTES`` of text, and those too large to probe.

        Each object is read as a single record, which is emitted only on reaching end of file. Corrupt
        and oversized objects both emit nothing, so they are distinguished by their readable byte count.
        An empty archive looks the same as one that fails immediately, and is reported as corrupt.
        """
        spark = objects.sparkSession
        whole_file_options = {
            "lineSep": "\0\1\2\3\4\5\6\7",
            "mapreduce.input.linerecordreader.line.maxlength": PROBED_BYTES,
        }
        fully_read = self._scan(
            spark,
            _collect_object_names(objects),
            ignoreCorruptFiles=True,
            **whole_file_options,
        ).select("stored_as")
        unverified = materialize(objects.join(fully_read, "stored_as", "left_anti"))
        records_by_object = self._scan(
            spark, _collect_object_names(unverified), ignoreCorruptFiles=True
        ).groupBy("stored_as")
        # Allow up to two bytes per line ending and three for a byte order mark.
        oversized = records_by_object.agg(
            *to_aliased_columns(bytes="sum(octet_length(record_text) + 2) + 3")
        ).filter(f"bytes >= {PROBED_BYTES}")
        corrupt = materialize(unverified.join(oversized, "stored_as", "left_anti"))
        return corrupt, unverified.join(corrupt, "stored_as", "left_anti")

    def _read_singly(self, objects: DataFrame) -> DataFrame:
        """Return the objects that fail a full read. Each is read in a separate job to isolate failures."""
        spark = objects.sparkSession

        def get_name_if_unreadable(name: str) -> str | None:
            try:
                self._scan(spark, [name]).count()
            except (Py4JJavaError, PySparkException) as error:
                return _find_failed_object(error, [name])
            return None

        with ThreadPoolExecutor(
            min(spark.sparkContext.defaultParallelism, MAX_SINGLE_FILE_READS)
        ) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(get_name_if_unreadable), name
                )
                for name in _collect_object_names(objects)
            ]
        failed_names = pa.array(
            [future.result() for future in futures], pa.string()
        ).drop_null()
        return spark.createDataFrame(pa.table({"stored_as": failed_names}))

    def _read_portion(
        self, objects: MeasuredFrame, batch: DataFrame
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Read a batch of objects, returning the records and DataFrames listing the unreadable objects.

        The first failure triggers a probe, and the second a full check of the objects too large to probe.
        This keeps the number of retries from growing with the number of unreadable objects.
        """
        unreadable_dfs: list[DataFrame] = []
        while True:
            names = _collect_object_names(batch)
            try:
                return self._records(objects, names), unreadable_dfs
            except (Py4JJavaError, PySparkException) as error:
                is_other_object = (
                    f"(stored_as <> {lit(_find_failed_object(error, names))})"
                )
                failed_objects = batch.filter(f"NOT {is_other_object}")
                if not unreadable_dfs:
                    corrupt, oversized = self._probe(batch.filter(is_other_object))
                    failed_objects = failed_objects.union(corrupt)
                elif len(unreadable_dfs) == 1:
                    failed_objects = failed_objects.union(
                        self._read_singly(oversized.filter(is_other_object))
                    )
                unreadable_dfs.append(materialize(failed_objects))
                batch = materialize(
                    batch.join(unreadable_dfs[-1], "stored_as", "left_anti")
                )

    def read(self, waiting: DataFrame) -> IngestResult:
        """Read the complete files from a set of pending objects returned by :meth:`waiting`."""
        objects = measure(waiting, taken="count_if(problem IS NULL)")
        valid_objects = objects.rows.filter("problem IS NULL")
        num_batches = objects.figures["taken"] // OBJECTS_PER_READ + 1
        batches = (
            valid_objects.filter(f"pmod(hash(stored_as), {num_batches}) = {i}").select(
                "stored_as"
            )
            for i in range(num_batches)
        )
        record_dfs, failures_by_batch = zip(
            *(self._read_portion(objects, batch) for batch in batches)
        )
        records = reduce(DataFrame.union, record_dfs)
        if unreadable_dfs := [
            df for batch_failures in failures_by_batch for df in batch_failures
        ]:
            failed_objects = reduce(DataFrame.union, unreadable_dfs).withColumns(
                to_column_map(failed="true")
            )
            problem_expr = first_label(
                ("UNREADABLE", "failed"),
                ("INCOMPLETE", f"bool_or(failed) {_FILE_WINDOW}"),
            )
            flagged = objects.rows.join(failed_objects, "stored_as", "left")
            classified = flagged.withColumns(
                to_column_map(problem=f"coalesce(problem, {problem_expr})")
            )
            objects = measure(classified, taken="count_if(problem IS NULL)")
            failed_files = objects.rows.filter("failed").select("file_name").distinct()
            records = objects.attach(
                records, failed_files, ["file_name"], "left_anti", spread_by="block"
            )
        object_log = objects.rows.select(
            "stored_as", "modified_at", "file_name", "problem"
        )
        accepted_count = objects.figures["taken"]
        return IngestResult(
            records, object_log, objects.count - accepted_count, accepted_count
        )

    def take(
        self,
        spark: SparkSession,
        seen: DataFrame | None = None,
        known: DataFrame | None = None,
    ) -> IngestResult:
        """Read all complete files that have not been loaded yet."""
        return self.read(self.waiting(spark, seen, known))
