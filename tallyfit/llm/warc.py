"""Write pages to WARC archives, make gzip archives splittable, and read them back.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
Normalisation decompresses it once and rewrites each record as a separate gzip member, with a sidecar
index of member offsets. Spark can then split the archive at any record or fetch individual records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.errors import StorageError
from tallyfit.llm import warc_records
from tallyfit.llm.support import arrays
from tallyfit.llm.support.blocks import choose_num_partitions
from tallyfit.llm.support.joins import skew_aware_left_join
from tallyfit.llm.warc_records import CorruptArchiveError
from tallyfit.session import fetch, create_local_df, materialize
from tallyfit.sources import task_files
from tallyfit.sources.folder import Folder

ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 4 * 2**20
MAX_SOURCE_FOLDERS = 50_000
INDEX_SUFFIX = ".idx"
PAGE_ID_FIELD = "Page-ID"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_ROWS_PER_BATCH = 256
_TASK_BYTES = 128 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters allowed in a URI in addition to letters, digits and "-._~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, size bigint, record_type string, url string"
_NORMALISED_SCHEMA = "source string, path string, n_records bigint, problem string"
_RECORDS_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, url string, "
    "page_id bigint, refers_to_record string, payload binary"
)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC response or revisit record.

    Record IDs are derived from the page ID and payload digest, so a revisit can compute the ID of
    the response it references.
    """
    original_id = page["original_id"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return warc_records.serialize_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Refers-To": _make_record_id(original_id, page["digest"]),
        "WARC-Profile": _REVISIT_PROFILE,
    }
    return warc_records.serialize_record(fields | revisit_fields, http_header)


def _write_streams(
    records: Iterator[bytes], folder: str, archive_bytes: int
) -> Iterator[dict]:
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with (
            task_files.create_file(path) as file,
            gzip.GzipFile("", "wb", 1, file) as stream,
        ):
            for record in chain([first_record], records):
                stream.write(record)
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
        yield {"path": path, "n_records": n_records}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, as one gzip stream per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response and its duplicates as revisits. Rows tied for the largest ID are all
    responses, and a NULL ID sorts lowest. NULL html becomes an empty payload, and other columns are
    ignored. Each page is a single record, so it must fit in task memory. Empty input writes no files.

    Returns each file's ``path`` and ``n_records``. Use this manifest instead of listing the folder,
    where a retried task can leave duplicate files.
    """
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*",
        "sha1(payload) AS digest",
        f"IF(length(payload) >= {min_revisit_bytes}, unhex(sha2(payload, 256)), NULL) AS content",
    )
    by_content = payloads_df.dropna(subset="content").groupBy("content")
    duplicates_df = by_content.agg(
        expr("max(page_id) AS latest"), expr("count(*) AS n")
    ).filter("n > 1")
    records_df = skew_aware_left_join(
        payloads_df,
        materialize(duplicates_df.drop("n"), "repeated-payloads"),
        "content",
    ).selectExpr(
        "page_id", "url", "payload", "digest", "nullif(latest, page_id) AS original_id"
    )
    folder = Folder(pages.sparkSession, folder).location()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(start, _ROWS_PER_BATCH)
            for b in batches
            for start in range(0, len(b), _ROWS_PER_BATCH)
        )
        records = (
            _serialize_page(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_info in _write_streams(records, folder, archive_bytes):
            yield pa.RecordBatch.from_pylist([file_info])

    return materialize(
        records_df.mapInArrow(write_partition, "path string, n_records bigint"),
        "archives",
    )


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[bytes, dict]]:
    """Yield each record compressed as a gzip member, along with its index metadata."""
    for record in warc_records.read_records(stream):
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = chain([record.head], record.block, [warc_records.RECORD_END])
        member = b"".join([*map(compressor.compress, chunks), compressor.flush()])
        yield member, {
            "size": len(record.head) + int(record.fields["content-length"]),
            "record_type": record.fields.get("warc-type"),
            "url": record.fields.get("warc-target-uri"),
        }


def normalise_file(source: str, folder: str, level: int = 6) -> dict:
    """Rewrite one archive in a single pass, buffering one compressed record at a time."""
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    archive_name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    result = {
        "source": source,
        "path": f"{folder}/{archive_name}",
        "n_records": 0,
        "problem": None,
    }
    # The index is committed last, so its presence means the archive was fully written.
    with (
        task_files.open_file(source) as file,
        task_files.create_file(result["path"] + INDEX_SUFFIX) as index,
        task_files.create_file(result["path"]) as archive,
    ):
        try:
            for member, entry in _members(gzip.GzipFile("", "rb", fileobj=file), level):
                location = {
                    "archive": archive_name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                index.write(json.dumps(location | entry).encode() + b"\n")
                archive.write(member)
                result["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["problem"] = str(exc)
    return result


def _resolve_paths(paths_df: DataFrame) -> DataFrame:
    """Resolve each ``path`` to a location that tasks can open.

    Only the distinct parent folders, which should be few, are resolved on the driver.
    """
    spark = paths_df.sparkSession
    name_sql = "substring_index(path, '/', -1)"
    parent_sql = f"left(path, length(path) - length({name_sql}))"
    path_parts_df = paths_df.selectExpr(
        f"{parent_sql} AS folder", f"{name_sql} AS name"
    )
    folders = fetch(
        path_parts_df.select("folder").distinct(),
        MAX_SOURCE_FOLDERS,
        "folders of archives",
    )
    location_rows = [
        {"folder": folder, "location": Folder(spark, folder or ".").location()}
        for folder in folders[0].to_pylist()
    ]
    locations_df = create_local_df(
        spark, location_rows, dict.fromkeys(["folder", "location"], pa.string())
    )
    resolved_df = path_parts_df.join(broadcast(locations_df), "folder")
    return resolved_df.selectExpr("location || '/' || name AS path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite the gzip WARC files listed in ``path`` into ``folder``, one gzip member per record.

    Each output file gets a JSON Lines sidecar index with one entry per record. Returns each file's
    ``source``, new ``path`` and ``n_records``. A corrupt file raises ``StorageError`` unless
    ``salvage`` is set, in which case the records before the corruption are kept and ``problem``
    holds the error message. NULL and duplicate paths are dropped. Output names are derived from the
    source paths, so reprocessing a file overwrites its previous output.
    """
    schema = _ddl_to_arrow_schema(_NORMALISED_SCHEMA)
    output_folder = Folder(archives.sparkSession, folder)
    output_folder.create()
    folder = output_folder.location()

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                [normalise_file(source, folder, level)], schema
            )

    paths_df = _resolve_paths(archives.select("path").dropna()).distinct()
    partitioned_df = paths_df.repartitionByRange(max(paths_df.count(), 1), "path")
    results_df = materialize(
        partitioned_df.mapInArrow(normalise_partition, _NORMALISED_SCHEMA),
        "normalised-archives",
    )
    if not salvage and (corrupt_file := results_df.dropna(subset="problem").first()):
        raise StorageError(f"{corrupt_file.source} is damaged: {corrupt_file.problem}")
    return results_df


def _read_members(
    entries: pa.Table, folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the records for the given index entries of one archive, in size-bounded batches."""
    entries = entries.sort_by("offset")
    with task_files.open_file(f"{folder}/{entries['archive'][0]}") as file:
        stream = io.BufferedReader(file, 2**20)
        for batch_slice in arrays.bounded_slices(
            entries["size"].to_numpy(), SPLIT_BYTES
        ):
            rows = [
                _read_member(stream, entry)
                for entry in entries[batch_slice].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _read_member(stream: BinaryIO, entry: dict) -> dict:
    stream.seek(entry["offset"])
    content = zlib.decompress(stream.read(entry["length"]), _GZIP_WBITS)
    record = next(warc_records.read_records(io.BytesIO(content)))
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    return entry | {
        "record_id": record.fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": warc_records.read_payload(record),
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes, one row per record. Raises if the folder does not exist."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(
    index_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records, including the stored ``payload``, for some or all rows of ``read_index``.

    Each task reads about ``split_bytes`` of an archive at a time, regardless of archive size.
    """
    schema, folder = (
        _ddl_to_arrow_schema(_RECORDS_SCHEMA),
        Folder(index_df.sparkSession, folder).location(),
    )

    def read_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _read_members(pa.Table.from_batches(batches), folder, schema)

    # Index entries are far smaller than their records, so Spark would choose too few partitions.
    n_partitions = choose_num_partitions(
        index_df, index_df.agg(F.sum("length")).first()[0] or 0, _TASK_BYTES
    )
    splits_df = index_df.withColumn("split", floor(col("offset") / split_bytes))
    partitioned_df = splits_df.repartition(n_partitions, "archive", "split")
    return partitioned_df.groupBy("archive", "split").applyInArrow(
        read_split, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes`` and ``payload_digest`` (SHA-1); add ``refers_to``.

    For a revisit, these columns hold the size, digest and page ID of the referenced response, or
    NULL if that response is not in ``records``.
    """
    payload_stats_df = records.selectExpr(
        "* EXCEPT (payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    metadata_df = materialize(payload_stats_df, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = metadata_df.filter(is_revisit).drop("payload_bytes", "payload_digest")
    referenced_ids_df = revisits_df.selectExpr(
        "refers_to_record AS record_id"
    ).distinct()
    originals_df = metadata_df.filter(~is_revisit).dropDuplicates(["record_id"])
    lookup_df = originals_df.join(referenced_ids_df, "record_id").selectExpr(
        "record_id AS refers_to_record",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    resolved_df = skew_aware_left_join(
        revisits_df, materialize(lookup_df, "revisited"), "refers_to_record"
    )
    return metadata_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to splittable archives in a new folder, and return the records as read back.

    The input row count is reconciled with the number of records written, normalised and read. Any
    mismatch raises ``StorageError``, which also catches well-formed files that are missing records.
    """
    manifest_df = write_archives(pages, f"{folder}/streams")
    indexed_folder = f"{folder}/indexed"
    normalised_df = normalise_archives(manifest_df, indexed_folder)
    records = resolve_revisits(
        read_archives(read_index(pages.sparkSession, indexed_folder), indexed_folder)
    )
    counts = {
        "given": pages.count(),
        "written": manifest_df.agg(F.sum("n_records")).first()[0] or 0,
        "normalised": normalised_df.agg(F.sum("n_records")).first()[0] or 0,
        "read": records.count(),
    }
    if len(set(counts.values())) > 1:
        count_summary = ", ".join(f"{n:,} {step}" for step, n in counts.items())
        raise StorageError(f"the records in {folder} do not add up: {count_summary}")
    return records
