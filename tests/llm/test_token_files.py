import hashlib
import os
import shutil
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.token_files import CompressionConfig, TokenFiles, write_token_files
from ledgerloom.operators import scale
from tests.llm.support import make_df, generate_text, with_edge_case_rows
from tests.support.tables import assert_same_rows, collect_sorted

SHORT_DOCUMENTS = [
    (3 * i, generate_text("north", 20 + i % 30, i)) for i in reversed(range(600))
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text, end_id=2: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    return output_dir, write_token_files(
        make_df(spark, SHORT_DOCUMENTS),
        str(output_dir),
        compression=CompressionConfig(3, 4096, 10_000),
    )


@pytest.mark.parametrize(
    ("rows", "end_id"),
    [
        (
            with_edge_case_rows(
                [
                    *(text for _, text in SHORT_DOCUMENTS[:8]),
                    "<|endoftext|>",
                    generate_text("east", 60_000, 1),
                ]
            ),
            2,
        ),
        ([(7, "one of many copies")] * 300 + [(8, None)], 70_000),
        ([], 2),
    ],
    ids=["odd rows", "one id and wide ids", "no rows"],
)
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, ids_of, rows, end_id):
    write_token_files(
        make_df(spark, rows),
        f"{tmp_path}/new",
        end_id=end_id,
        compression=CompressionConfig(shard_bytes=50_000),
    )
    files = TokenFiles(spark, f"{tmp_path}/new")
    result_rows = files.read().orderBy("start").collect()
    decoded = [
        (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4"))) for row in result_rows
    ]
    assert Counter(decoded) == Counter(
        (doc_id, ids_of(text, end_id)) for doc_id, text in rows
    )
    assert [row.doc_id for row in result_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    start_offsets = [0, *accumulate(len(token_ids) for _, token_ids in decoded)]
    assert [
        *(row.start for row in result_rows),
        files.manifest.n_tokens,
    ] == start_offsets
    assert (files.manifest.n_documents, files.manifest.id_type) == (
        len(rows),
        "<u2" if end_id == 2 else "<u4",
    )
    assert files.damaged().collect() == []


def test_start_offsets_are_unchanged_above_broadcast_threshold(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(scale, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scale, "PIECE_ROWS", 20)
    files = write_token_files(
        make_df(spark, SHORT_DOCUMENTS),
        str(tmp_path),
        compression=CompressionConfig(3, 4096, 5_000),
    )
    assert_same_rows(
        files.index.select("doc_id", "start"),
        collect_sorted(written[1].index, "doc_id", "start"),
    )


def test_shards_are_standard_zstd_streams_with_shared_dictionary(written, ids_of):
    output_dir, files = written
    dictionary = (output_dir / "dictionary.bin").read_bytes()
    shards = sorted((output_dir / "shards").iterdir())
    assert (
        hashlib.sha256(dictionary).hexdigest() == files.manifest.dictionary_sha256
        and len(shards) > 3
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressed = decompressor.stream_reader(
        b"".join(map(Path.read_bytes, shards)), read_across_frames=True
    ).read()
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for _, text in sorted(SHORT_DOCUMENTS) for token_id in ids_of(text)
    ]


def test_dictionary_improves_compression_of_short_documents(written, ids_of):
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_bytes = sum(
        len(baseline_compressor.compress(np.array(ids_of(text), "<u2").tobytes()))
        for _, text in SHORT_DOCUMENTS
    )
    assert written[1].manifest.compressed_bytes < 0.8 * baseline_bytes


def test_index_supports_random_access_to_documents(written, ids_of):
    files, texts = written[1], dict(SHORT_DOCUMENTS)
    assert tuple(files.ids_of(900)) == ids_of(texts[900])
    subset_df = files.read(files.index.filter("doc_id % 21 < 6"))
    expected = [
        (doc_id, np.array(ids_of(text), "<u4").tobytes())
        for doc_id, text in SHORT_DOCUMENTS
        if doc_id % 21 < 6
    ]
    assert_same_rows(subset_df.select("doc_id", "token_ids"), expected)
    with pytest.raises(KeyError):
        files.ids_of(901)


def test_detects_corruption_and_dictionary_mismatch(spark, tmp_path):
    """Deliberately corrupt the shard and dictionary, and check that the affected reads fail."""
    files = write_token_files(make_df(spark, SHORT_DOCUMENTS[:2]), str(tmp_path))
    (shard,) = (tmp_path / "shards").iterdir()
    content = shard.read_bytes()
    shard.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    assert len(files.ids_of(SHORT_DOCUMENTS[1][0])) > 20
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        files.ids_of(SHORT_DOCUMENTS[0][0])
    shard.write_bytes(content[:8] + bytes(32) + content[40:])
    with pytest.raises(ValueError, match="another dictionary"):
        files.ids_of(SHORT_DOCUMENTS[1][0])
    (tmp_path / "dictionary.bin").write_bytes(b"other")
    with pytest.raises(ValueError, match="not the one"):
        TokenFiles(spark, str(tmp_path))


def test_integrity_scan_reports_exactly_the_corrupted_documents(
    spark, written, tmp_path
):
    """Copy the files and deliberately corrupt each of the first five shards in a different way."""
    output_dir, files = written
    assert files.damaged().collect() == []
    entries_by_shard = [
        list(rows)
        for _, rows in groupby(
            files.index.orderBy("start").collect(), attrgetter("shard")
        )
    ]
    missing, bad_header, truncated, bad_frame, wrong_length = entries_by_shard[:5]
    copy_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns(missing[0].shard)
    )
    for entry, byte_offset in (
        (bad_header[0], 10),
        (bad_frame[1], bad_frame[2].offset - 1),
        (wrong_length[0], wrong_length[0].offset + 9),
    ):
        content = bytearray((copy_dir / "shards" / entry.shard).read_bytes())
        content[byte_offset] ^= 2
        (copy_dir / "shards" / entry.shard).write_bytes(content)
    os.truncate(copy_dir / "shards" / truncated[0].shard, truncated[-2].offset + 3)

    entries_by_error = {
        "MISSING_SHARD": missing,
        "BAD_HEADER": bad_header,
        "TRUNCATED": truncated[-2:],
    }
    entries_by_error |= {"BAD_FRAME": bad_frame[1:2], "WRONG_LENGTH": wrong_length[:1]}
    corrupted_files = TokenFiles(spark, str(copy_dir))
    assert_same_rows(
        corrupted_files.damaged(),
        [
            (*entry, error)
            for error, entries in entries_by_error.items()
            for entry in entries
        ],
    )
    valid_index_df = corrupted_files.index.join(
        corrupted_files.damaged(), "start", "left_anti"
    )
    assert len(corrupted_files.read(valid_index_df).collect()) == len(
        SHORT_DOCUMENTS
    ) - sum(map(len, entries_by_error.values()))


def test_rejects_overwrite_and_reading_incomplete_output(spark, written, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, SHORT_DOCUMENTS), str(written[0]))
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path))


def test_export_token_ids_matches_tokenizer_on_sample_data(
    spark, sample_folder, ids_of
):
    table = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    token_arrays = [np.array(ids_of(text), "<u4") for text in table["text"].to_pylist()]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = zip(
        table["doc_id"].to_pylist(),
        start_offsets,
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert_same_rows(queries.export_token_ids(spark, sample_folder), expected)
