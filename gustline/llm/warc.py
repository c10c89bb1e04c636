"""Write web pages to dictionary-compressed WARC archives and read them back.

Records are small and similar, so they compress poorly on their own. A Zstandard dictionary trained on a
sample of the records recovers most of the compression ratio while keeping each record independently readable.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.errors import DataError, require
from gustline.llm import arrays
from gustline.llm.frames import (
    attach,
    hash_to_unit_interval,
    sampling_threshold,
    stored,
)
from gustline.llm.warc_format import (
    ArchiveWriter,
    format_record,
    parse_message,
    parse_record,
    read_frames,
)
from gustline.sources.files import resolve_hadoop_path, join_path
from gustline.sources.formats import load, save

_ARCHIVE_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Reserved URI characters, plus the percent sign to avoid double-encoding existing escapes.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

# Minimum number of samples for training a Zstandard dictionary.
_MIN_SAMPLES = 16
_BUFFER_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("page_id", "refers_to", "payload_bytes", "offset", "length")
        ),
        *(
            (name, pa.string())
            for name in (
                "record_type",
                "record_id",
                "date",
                "url",
                "payload_digest",
                "file",
            )
        ),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication and compression settings. Identical payloads of at least `min_revisit_bytes` are stored once.

    The dictionary is trained on the first `sample_bytes` of up to `sample_records` records, sampled by hash.
    No other page data is collected to the driver.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 112 << 10
    sample_records: int = 2000
    sample_bytes: int = 16 << 10
    level: int = 6


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, and one archive per partition, to an empty directory.

    Among pages with identical payloads, all rows with the largest id become response records and the rest become
    revisit records. A null html is written as an empty payload, a null url as `about:blank`, and a null id sorts
    lowest. Other columns are ignored, and empty input produces no archives.

    Each archive is written to a temporary file and renamed when complete, so a retried task overwrites it. Returns
    a manifest of `file`, `n_records` and `n_bytes`, which is also saved under `_manifest` as a completion marker.
    """
    spark = pages_df.sparkSession
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    require(
        not (hadoop_fs.exists(hadoop_path) and len(hadoop_fs.listStatus(hadoop_path))),
        f"{output_dir} is not empty",
    )
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records_df = _plan_records(pages_df, settings.min_revisit_bytes)
    dictionary = _train_dictionary(records_df, pages_df.count(), warc_date, settings)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in _format_pages(batch, warc_date)
        )
        if (first_record := next(records, None)) is None:
            return
        (fs, path), file_name = (
            _resolve_hadoop_path(output_uri),
            f"part-{TaskContext.get().partitionId():05d}{_ARCHIVE_SUFFIX}",
        )
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            writer = ArchiveWriter(stream, dictionary, settings.level)
            for record in chain([first_record], records):
                writer.write(record)
                n_records += 1
            n_bytes = stream.tell()
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    manifest_df = records_df.mapInArrow(
        write_partition, "file string, n_records bigint, n_bytes bigint"
    )
    save(manifest_df, join_path(output_dir, "_manifest", "files"))
    return load(
        spark, [join_path(output_dir, "_manifest", "files")], manifest_df.schema
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into one row per response or revisit record. One task streams each archive.

    `payload_bytes` and `payload_digest` (base32 SHA-1) always describe the full payload. For a revisit, `payload`
    is null and `refers_to` is the page id of the original response. `file`, `offset` and `length` locate the
    record. A corrupt archive or a payload digest mismatch fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_hadoop_path(uri)
            with fs.open_input_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for offset, length, record in read_frames(stream):
                    if row := _extract_record_metadata(record):
                        rows.append(
                            row
                            | {
                                "file": path.rpartition("/")[2],
                                "offset": offset,
                                "length": length,
                            }
                        )
                    if (n_bytes := n_bytes + len(record)) > arrays.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files_df.select("path").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add digests and deduplicate payloads. Revisits get a null payload and a reference to the `original` page."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).cast("binary").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("n_bytes"),
        sha1(payload).alias("digest"),
    )
    originals_df = (
        hashed_df.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("page"), count("*").alias("n"))
    )
    joined_df = attach(
        hashed_df,
        stored(originals_df.where("n > 1").select("digest", "page.*")),
        {"digest": col("digest")},
        "original",
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    return joined_df.withColumns(
        {
            "payload": when(~is_revisit, col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )


def _train_dictionary(
    records_df: DataFrame, n_pages: int, warc_date: str, settings: ArchiveSettings
) -> bytes:
    sample_key = hash_to_unit_interval("page_id", "url")
    sampled_df = records_df.where(
        sample_key < sampling_threshold(settings.sample_records, n_pages)
    )
    truncated_df = sampled_df.withColumn(
        "payload", substring("payload", 1, settings.sample_bytes)
    )
    sample = (
        truncated_df.orderBy(sample_key, "digest")
        .limit(settings.sample_records)
        .toArrow()
    )
    records = list(_format_pages(sample, warc_date)) or [
        format_record({}, _HTTP_HEADER_TEMPLATE)
    ]
    records *= -(-_MIN_SAMPLES // len(records))
    # Fix the segment size (k) and d-mer size (d) to skip the parameter search, which gives little benefit.
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=1024, d=8, level=settings.level
    ).as_bytes()


def _format_pages(pages: pa.RecordBatch | pa.Table, warc_date: str) -> Iterator[bytes]:
    for row_slice in arrays.slice_by_weight(
        arrays.value_lengths(pages["payload"]), arrays.SLICE_BYTES
    ):
        for page in pages[row_slice].to_pylist():
            original = page["original"]
            headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(page),
                "WARC-Date": warc_date,
                "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
                "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(page['digest']))}",
                "Page-ID": page["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            if original:
                headers |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(original),
                    "WARC-Refers-To-Target-URI": quote(
                        original["url"], _URI_SAFE_CHARS
                    ),
                    "WARC-Refers-To-Date": warc_date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            yield format_record(
                headers,
                _HTTP_HEADER_TEMPLATE % page["n_bytes"] + (page["payload"] or b""),
            )


def _extract_record_metadata(record: bytes) -> dict | None:
    headers, block = parse_record(record)
    if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
        return None
    http_headers, payload = parse_message(block)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if record_type == "response":
        expected_digest = digest
        digest = _base32(hashlib.sha1(payload).digest())
        if algorithm == "sha1" and expected_digest != digest:
            raise DataError(
                f"the payload of {headers.get('warc-record-id')} doesn't match its digest"
            )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    return {
        "page_id": parse_int(headers.get("page-id")),
        "refers_to": parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else parse_int(http_headers.get("content-length"))
        ),
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest,
        "payload": payload if record_type == "response" else None,
    }


def _record_id(page: dict) -> str:
    """Derive a deterministic record id from the page, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["page_id"]} {page["digest"]} '.encode() + page['url']).urn}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _resolve_hadoop_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path string, which is a URI without percent-encoding."""
    return FileSystem.from_uri(quote(uri, ":/@"))
