"""Compressed token ID storage with random access by document.

Each document is stored as a separate Zstandard frame. Small frames compress poorly on their own, so
all frames share a dictionary trained on a sample of serialized token IDs. Directory layout:

* ``dictionary.bin``: the shared compression dictionary.
* ``shards/``: frames sorted by ``doc_id`` across files in name order. Each shard starts with a
  skippable frame containing the dictionary's SHA-256, so it remains readable by ``zstd -d -D``.
* ``index/``: a Parquet table of ``doc_id``, ``start`` (the global token offset), ``n_tokens``,
  and the ``shard``, byte ``offset`` and ``size`` of each frame.
* ``manifest.json``: written last as the commit marker. The output is incomplete without it.

Tasks access shards through PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

import hashlib
import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from ledgerloom.functions.sql import to_column_map, to_aliased_columns
from ledgerloom.llm import broadcast
from ledgerloom.llm.arrays import (
    Texts,
    counts_to_offsets,
    find_runs,
    slices_by_size,
    to_struct_array,
)
from ledgerloom.llm.frames import BATCH_BYTES, TEXT, flat_map_documents, store
from ledgerloom.llm.packing import Encoder
from ledgerloom.llm.samples import SampleLimit
from ledgerloom.operators.scale import measure, running_total
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.tables import BLOCK_BITS

INDEX_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, shard STRING, offset BIGINT, size BIGINT"

# Magic number that tells Zstandard decoders to skip a frame.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SAMPLE_HASH_RANGE = 1 << 48
# Minimum compressed bytes needed to justify the overhead of another task.
_MIN_TASK_BYTES = 1 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings. The dictionary is trained on text prefixes that split the ``sample`` byte budget evenly."""

    level: int = 3
    dictionary_bytes: int = 112 << 10
    shard_bytes: int = 128 << 20
    sample: SampleLimit = SampleLimit()


@dataclass(frozen=True)
class Manifest:
    """Dataset metadata. ``id_type`` is the NumPy dtype: little-endian uint16 if all token IDs fit, otherwise uint32."""

    id_type: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str
    n_documents: int
    n_tokens: int
    compressed_bytes: int


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _choose_task_count(
    spark: SparkSession, compressed_bytes: int, max_task_bytes: int
) -> int:
    """Return the larger of the shuffle partition count and default parallelism, adjusted to bound task size."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(
        1,
        min(parallelism, compressed_bytes // _MIN_TASK_BYTES),
        -(-compressed_bytes // max_task_bytes),
    )


class _Serializer:
    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json)
        added_ids = (token["id"] for token in config["added_tokens"])
        vocabulary = config["model"]["vocab"]
        max_id = max(
            end_id,
            *added_ids,
            *(
                vocabulary.values()
                if isinstance(vocabulary, dict)
                else [len(vocabulary)]
            ),
        )
        self._encoder = Encoder(tokenizer_json)
        self._end_id = end_id
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"

    def arrays(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokenize each text into an array of token IDs terminated by ``end_id``."""
        ids, offsets = self._encoder.encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(self.id_type)
        return np.split(terminated_ids, offsets[1:] + np.arange(1, len(offsets)))[:-1]


def _sample_text_prefixes(docs: DataFrame, limit: SampleLimit) -> pa.Array:
    """Sample text prefixes by ``doc_id`` hash. Filtering first keeps the per-task top-K small."""
    fraction = (2 * limit.documents + 20) / max(docs.count(), 1)
    prefix_expr = f"make_valid_utf8(string(left(binary({TEXT}), {limit.text_bytes // max(limit.documents, 1)})))"
    prefixes = docs.selectExpr(
        f"pmod(xxhash64(doc_id), {_SAMPLE_HASH_RANGE}) / {_SAMPLE_HASH_RANGE} AS draw",
        f"{prefix_expr} AS opening",
    )
    sample = (
        prefixes.filter(f"draw < {fraction}")
        .orderBy("draw", "opening")
        .limit(limit.documents)
        .toArrow()
    )
    return sample["opening"].combine_chunks()


def train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, level=compression.level
        )
    except zstandard.ZstdError:
        return b"".join(samples)[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (task-local shard number, batch slice) pairs, assigning frames to shards by start offset."""
    bytes_written = 0
    for batch in batches:
        offsets = bytes_written + Texts.of(batch["frame"]).bounds
        shard_numbers = offsets[:-1] // shard_bytes
        bytes_written = offsets[-1]
        for start, count in zip(*find_runs(shard_numbers)):
            yield int(shard_numbers[start]), batch.slice(start, count)


def _write_shards(
    sorted_frames: DataFrame, uri: str, header: bytes, shard_bytes: int
) -> DataFrame:
    """Write shards and return each frame's location and token offset (``before``) within its ``task``.

    Writes are idempotent: a retried task produces the same bytes.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id, tokens_written = (
            _resolve_filesystem(uri),
            TaskContext.get().partitionId(),
            0,
        )
        for shard_number, slices in groupby(
            _split_into_shards(batches, shard_bytes), itemgetter(0)
        ):
            shard_name = f"{partition_id:07}-{shard_number:05}.zst"
            temp_path = f"{root}/shards/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                offset = stream.write(header)
                for _, batch in slices:
                    frames, token_offsets = Texts.of(
                        batch["frame"]
                    ), tokens_written + counts_to_offsets(batch["n_tokens"].to_numpy())
                    location_columns = {
                        "task": np.full(len(batch), partition_id),
                        "before": token_offsets[:-1],
                        "shard": pa.repeat(shard_name, len(batch)),
                        "offset": offset + frames.bounds[:-1],
                        "size": np.diff(frames.bounds),
                    }
                    offset, tokens_written = (
                        offset + stream.write(frames.data.data),
                        token_offsets[-1],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "n_tokens": batch["n_tokens"],
                            **location_columns,
                        }
                    )
            fs.move(temp_path, f"{root}/shards/{shard_name}")

    schema = "doc_id BIGINT, n_tokens BIGINT, task BIGINT, before BIGINT, shard STRING, offset BIGINT, size BIGINT"
    return sorted_frames.mapInArrow(write_partition, schema)


def _build_index(frame_locations: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global offsets. Only the per-task totals are sorted."""
    task_totals = measure(
        frame_locations.groupBy("task").agg(*to_aliased_columns(ids="sum(n_tokens)"))
    )
    keyed_totals = task_totals.rows.withColumns(
        to_column_map(
            corpus="''", block=f"shiftright(task, {BLOCK_BITS})", ordinal="task"
        )
    )
    task_offsets = running_total(
        keyed_totals, "through", "ids", per=["corpus"]
    ).selectExpr("task", "through - ids AS earlier")
    entries = task_totals.attach(
        frame_locations, task_offsets, ["task"], spread_by="before"
    )
    return entries.selectExpr(
        "doc_id", "earlier + before AS start", "n_tokens", "shard", "offset", "size"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    compression: CompressionConfig = CompressionConfig(),
) -> "TokenFiles":
    """Write each document's token IDs, followed by ``end_id``, to a new or empty folder.

    Null or empty text produces only ``end_id``. Each row is a separate document: null ``doc_id``
    values sort last, and duplicates are stored adjacently, ordered by frame hash. Other columns
    are ignored, and empty input produces no shards. Only compressed frames are shuffled.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that is read on the driver. It defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    target = HadoopFolder(docs.sparkSession, folder)
    if target.has(".") and target.names():
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_bytes = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_bytes()
    serializer = _Serializer(tokenizer_bytes.decode(), end_id)
    broadcast_serializer = broadcast(spark, serializer)
    samples = [
        ids.tobytes()
        for ids in serializer.arrays(_sample_text_prefixes(docs, compression.sample))
    ]
    dictionary = train_dictionary(samples, compression)
    level = compression.level

    def compress_batch(texts: pa.Array, doc_ids: pa.Array) -> pa.StructArray:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        token_arrays = broadcast_serializer.value.arrays(texts)
        frames = pa.array(
            [compressor.compress(ids.tobytes()) for ids in token_arrays],
            pa.large_binary(),
        )
        return to_struct_array(
            doc_id=doc_ids,
            n_tokens=pa.array(map(len, token_arrays), pa.int64()),
            frame=frames,
        )

    compressed_docs = flat_map_documents(
        docs,
        compress_batch,
        "doc_id BIGINT, n_tokens BIGINT, frame BINARY",
        col("doc_id").cast("bigint"),
    )
    # The last two keys let range partitioning split a skewed doc_id, even if its rows are identical.
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("frame"), "copy")
    frames = measure(
        compressed_docs.withColumn("copy", monotonically_increasing_id()),
        store,
        n_tokens="coalesce(sum(n_tokens), 0)",
        compressed_bytes="coalesce(sum(octet_length(frame)), 0)",
    )

    fs, root = _resolve_filesystem(target.uri)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/dictionary.bin") as stream:
        stream.write(dictionary)
    num_tasks = _choose_task_count(
        spark, frames.figures["compressed_bytes"], compression.shard_bytes
    )
    sorted_frames = (
        frames.rows.repartitionByRange(num_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("copy")
    )
    frame_locations = store(
        _write_shards(
            sorted_frames,
            target.uri,
            _build_header(dictionary),
            compression.shard_bytes,
        )
    )
    _build_index(frame_locations).sortWithinPartitions("start").write.parquet(
        f"{folder}/index"
    )

    digests = (
        hashlib.sha256(content).hexdigest() for content in (tokenizer_bytes, dictionary)
    )
    manifest = Manifest(
        serializer.id_type, end_id, *digests, frames.count, **frames.figures
    )
    target.create_text("manifest.json", json.dumps(asdict(manifest), indent=2))
    return TokenFiles(spark, folder)


class FrameReader:
    """Reads frames by shard and offset. Needs no Spark session, so it can be passed to tasks or data loaders."""

    def __init__(self, uri: str, manifest: Manifest):
        self._uri, self._id_type, (fs, root) = (
            uri,
            manifest.id_type,
            _resolve_filesystem(uri),
        )
        with fs.open_input_file(f"{root}/dictionary.bin") as stream:
            self._dictionary = stream.read()
        if hashlib.sha256(self._dictionary).hexdigest() != manifest.dictionary_sha256:
            raise ValueError(
                f"The dictionary in {uri} is not the one that its manifest names"
            )

    def read(self, shard: str, offset: int, sizes: np.ndarray) -> list[np.ndarray]:
        """Read token IDs from contiguous frames. A corrupt frame fails its checksum and raises an error."""
        (fs, root), header = _resolve_filesystem(self._uri), _build_header(
            self._dictionary
        )
        with fs.open_input_file(f"{root}/shards/{shard}") as stream:
            if stream.read_at(len(header), 0) != header:
                raise ValueError(f"Shard {shard} was written with another dictionary")
            frames = np.split(
                np.frombuffer(stream.read_at(np.sum(sizes), offset), np.uint8),
                np.cumsum(sizes),
            )[:-1]
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self._dictionary)
        )
        return [
            np.frombuffer(decompressor.decompress(frame), self._id_type)
            for frame in frames
        ]

    def problems(
        self, shard: str, offset: int, sizes: np.ndarray, n_tokens: np.ndarray
    ) -> list[str | None]:
        """Validate contiguous frames and return an error code or None for each. Storage errors propagate."""
        (fs, root), header = _resolve_filesystem(self._uri), _build_header(
            self._dictionary
        )
        file_info = fs.get_file_info(f"{root}/shards/{shard}")
        if not file_info.is_file:
            return ["MISSING_SHARD"] * len(sizes)
        with fs.open_input_file(file_info.path) as stream:
            if file_info.size < len(header) or stream.read_at(len(header), 0) != header:
                return ["BAD_HEADER"] * len(sizes)
            content = memoryview(
                stream.read_at(np.sum(sizes), offset)
                if offset < file_info.size
                else b""
            )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self._dictionary)
        )

        def validate_frame(start: int, stop: int, expected_bytes: int) -> str | None:
            if stop > len(content):
                return "TRUNCATED"
            try:
                # Check before decompressing, since a corrupt frame can declare an arbitrary size.
                if zstandard.frame_content_size(content[start:stop]) != expected_bytes:
                    return "WRONG_LENGTH"
                decompressor.decompress(content[start:stop])
            except zstandard.ZstdError:
                return "BAD_FRAME"
            return None

        frame_offsets = counts_to_offsets(sizes)
        return list(
            map(
                validate_frame,
                frame_offsets[:-1],
                frame_offsets[1:],
                n_tokens * np.dtype(self._id_type).itemsize,
            )
        )


def _neighbours(entries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches of index entries whose frames are contiguous within a shard."""
    for batch in entries:
        offsets = batch["offset"].to_numpy()
        sizes = batch["size"].to_numpy()
        shard_ids = pc.dictionary_encode(batch["shard"]).indices.to_numpy()
        for start, count in zip(
            *find_runs(shard_ids, offsets + sizes - np.cumsum(sizes))
        ):
            contiguous = batch.slice(start, count)
            yield from (
                contiguous[row_slice]
                for row_slice in slices_by_size(
                    contiguous["size"].to_numpy(), BATCH_BYTES
                )
            )


class TokenFiles:
    """A committed token dataset, exposing its ``manifest``, ``index`` and frame ``reader``."""

    def __init__(self, spark: SparkSession, folder: str):
        source = HadoopFolder(spark, folder)
        if not source.has("manifest.json"):
            raise FileNotFoundError(f"{folder} holds no finished token files")
        self.manifest = Manifest(**json.loads(source.read_text("manifest.json")))
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
        self.reader = FrameReader(source.uri, self.manifest)

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return a document's token IDs, reading only its frame. For a duplicate ``doc_id``, use the first entry."""
        entry = self.index.filter(col("doc_id") == doc_id).orderBy("start").first()
        if entry is None:
            raise KeyError(doc_id)
        return self.reader.read(entry.shard, entry.offset, np.array([entry["size"]]))[0]

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents or the given index ``entries``.

        ``token_ids`` holds little-endian unsigned 32-bit integers. Reads of contiguous frames are coalesced.
        """
        reader = self.reader
        entries = self.index if entries is None else entries

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _neighbours(batches):
                token_arrays = reader.read(
                    batch["shard"][0].as_py(),
                    batch["offset"][0].as_py(),
                    batch["size"].to_numpy(),
                )
                token_columns = {
                    "n_tokens": pa.array(map(len, token_arrays), pa.int64()),
                    "token_ids": pa.array(
                        [ids.astype("<u4").tobytes() for ids in token_arrays],
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": batch["start"],
                        **token_columns,
                    }
                )

        sorted_entries = self._in_order(entries)
        return sorted_entries.mapInArrow(
            read_partition,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY",
        )

    def damaged(self) -> DataFrame:
        """Validate all frames in one pass and return the unreadable index entries with a ``problem`` code.

        The codes are MISSING_SHARD, BAD_HEADER (e.g. a dictionary mismatch), TRUNCATED, WRONG_LENGTH and BAD_FRAME
        (a decoding or checksum failure). One corrupt frame does not imply that adjacent frames are corrupt.
        """
        reader = self.reader

        def validate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _neighbours(batches):
                location = (
                    batch["shard"][0].as_py(),
                    batch["offset"][0].as_py(),
                    batch["size"].to_numpy(),
                )
                error_codes = pa.array(
                    reader.problems(*location, batch["n_tokens"].to_numpy()),
                    pa.string(),
                )
                yield batch.append_column("problem", error_codes).filter(
                    error_codes.is_valid()
                )

        return self._in_order(self.index).mapInArrow(
            validate_partition, f"{INDEX_SCHEMA}, problem STRING"
        )

    def _in_order(self, entries: DataFrame) -> DataFrame:
        num_tasks = _choose_task_count(
            entries.sparkSession,
            self.manifest.compressed_bytes,
            CompressionConfig.shard_bytes,
        )
        return (
            entries.select(*self.index.columns)
            .repartitionByRange(num_tasks, "start")
            .sortWithinPartitions("start")
        )
