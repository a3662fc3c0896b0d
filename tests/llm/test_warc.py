"""Test lossless WARC round trips and corruption handling. All pages and files are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyfit.errors import StorageError
from tallyfit.llm import warc
from tallyfit.llm.warc_records import serialize_record
from tests.helpers import assert_rows_equal, column, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"
RECORDS = [
    serialize_record({"WARC-Type": "warcinfo"}, b""),
    serialize_record(
        {"WARC-Type": "resource"},
        serialize_record({"WARC-Type": "nested"}, b"\r\n\r\n"),
    ),
    b"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n two\r\ncontent-length:2\r\n\r\nhi\r\n\r\n",
    serialize_record({"WARC-Type": "resource"}, random.Random(1).randbytes(3_000_000)),
]


def normalise_archive(tmp_path, content):
    (tmp_path / "in.warc.gz").write_bytes(content)
    result = warc.normalise_file(
        f"file://{tmp_path}/in.warc.gz", f"file:{tmp_path}/out"
    )
    path = result["path"].removeprefix("file:")
    archive = Path(path).read_bytes()
    index_path = Path(path + warc.INDEX_SUFFIX)
    entries = [json.loads(line) for line in index_path.read_text().splitlines()]
    members = [gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in entries]
    assert sum(entry["length"] for entry in entries) == len(archive)
    return result, entries, members


def test_writes_each_record_as_gzip_member_at_indexed_offset(tmp_path):
    for content in (
        gzip.compress(b"".join(RECORDS)),
        b"".join(map(gzip.compress, RECORDS)),
    ):
        result, entries, members = normalise_archive(tmp_path, content)
        assert members == RECORDS and (result["n_records"], result["problem"]) == (
            4,
            None,
        )
        record_types = [entry["record_type"] for entry in entries]
        assert record_types == ["warcinfo", "resource", "metadata", "resource"]
    assert len(list((tmp_path / "out").iterdir())) == 2


@pytest.mark.parametrize(
    ("content", "n_whole"),
    [
        (gzip.compress(b"".join(RECORDS))[:-5_000], 3),
        (gzip.compress(b"".join(RECORDS)[:-50]), 3),
        (gzip.compress(RECORDS[0] + b"WARC/1.1\r\nContent-Length: -4\r\n\r\n"), 1),
        (gzip.compress(RECORDS[0] + b"WARC/1.1\r\nContent-Le"), 1),
        (gzip.compress(b"plain text"), 0),
        (b"not compressed", 0),
    ],
    ids=[
        "cut stream",
        "cut record",
        "bad length",
        "cut head",
        "other content",
        "no gzip",
    ],
)
def test_corrupt_file_keeps_complete_records_and_reports_error(
    tmp_path, content, n_whole
):
    result, _, members = normalise_archive(tmp_path, content)
    assert members == RECORDS[:n_whole] and result["problem"]


def round_trip(spark, rows, folder):
    written_df = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, rows), f"{folder}/a", archive_bytes=5_000
    )
    result_df = warc.normalise_archives(written_df, f"{folder}/b")
    assert sum(column(result_df, "n_records")) == len(rows)
    return warc.read_archives(
        warc.read_index(spark, f"{folder}/b"), f"{folder}/b", split_bytes=900
    )


def test_round_trip_stores_duplicates_as_revisits_of_max_page_id(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    tied_html = "t" * 2_000
    long_html = "\r\n\r\nWARC/1.1\r\n" * 300_000
    pages = [
        (1, at_limit, 7),
        (7, at_limit, None),
        (None, at_limit, 7),
        (2, below_limit, None),
        (3, below_limit, None),
        (-4, long_html, 0),
        (0, long_html, None),
        (5, None, None),
        (6, "", None),
        *[(8, tied_html, 9), (9, tied_html, None)] * 2,
    ]
    urls = [None, "http://a.example/ü ?x\r\nWARC-Type: other"]
    rows = [
        (page_id, urls[i % 2], html, 0) for i, (page_id, html, _) in enumerate(pages)
    ]
    records_df = round_trip(spark, rows, tmp_path)
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in pages
    ]
    expected_stored = [
        (page_id, data if refers_to is None else b"")
        for page_id, data, refers_to in payloads
    ]
    assert_rows_equal(records_df.select("page_id", "payload"), expected_stored)
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            refers_to is not None,
            refers_to,
        )
        for page_id, data, refers_to in payloads
    ]
    select_exprs = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type = 'revisit'",
        "refers_to",
    ]
    assert_rows_equal(
        warc.resolve_revisits(records_df).selectExpr(*select_exprs), expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert_rows_equal(warc.resolve_revisits(round_trip(spark, [], tmp_path)), [])


def without_last_record(content):
    return gzip.compress(gzip.decompress(content).rpartition(b"WARC/1.1")[0])


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda content: content[: len(content) // 2], "is damaged"),
        (without_last_record, "20 given, 20 written, 19 normalised, 19 read"),
    ],
    ids=["cut in half", "a whole record gone"],
)
def test_missing_record_raises_storage_error(
    spark, tmp_path, monkeypatch, damage, message
):
    original_write = warc.write_archives

    def write_and_corrupt(pages, folder):
        written_df = original_write(pages, folder)
        archive_path = next(Path(folder).iterdir())
        archive_path.write_bytes(damage(archive_path.read_bytes()))
        return written_df

    monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, f"page {page_id}", 0) for page_id in range(20)],
    )
    with pytest.raises(StorageError, match=message):
        warc.archive_pages(pages_df, str(tmp_path))


def test_salvage_option_recovers_records_from_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS))[:-5_000])
    paths_df = create_df(
        spark,
        "path string",
        [f"{tmp_path}/cut.warc.gz", f"file:{tmp_path}/cut.warc.gz"],
    )
    result_df = warc.normalise_archives(paths_df, f"{tmp_path}/out", salvage=True)
    assert_rows_equal(
        result_df.selectExpr("n_records", "problem IS NOT NULL"), [(3, True)]
    )


def test_reads_very_large_record_header(tmp_path):
    record = serialize_record({"WARC-Target-URI": "x" * 20_000_000}, b"body")
    assert normalise_archive(tmp_path, gzip.compress(record * 2, 1))[2] == [record] * 2


def test_read_index_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warc.read_index(spark, f"{tmp_path}/nowhere")
