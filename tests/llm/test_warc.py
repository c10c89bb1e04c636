"""Test WARC round trips and verify the file layout by parsing archives without the library's reader."""

import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard

from gustline.errors import ConfigurationError, DataError
from gustline.llm import queries
from gustline.llm.warc import ArchiveSettings, read_archives, write_archives
from gustline.llm.warc_format import read_frames
from tests.llm.support import (
    load_fixture_rows,
    in_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_fixture_folder

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_with_revisits_and_edge_case_pages(spark, either_plan, tmp_path):
    # The synthetic payload and URL mimic a record terminator and a header.
    adversarial_payload = "é\r\n\r\nWARC/1.1\r\n\r\n\x00"
    output_dir = str(tmp_path / "with space")
    responses = [
        (9, "http://a/", "same"),
        (9, "http://a/", "same"),
        (4, None, ""),
        (5, "http://é/\r\nPage-ID: 0", adversarial_payload),
    ]
    responses += [
        (None, "http://b/", "alone"),
        (6, "http://c/", generate_text(0, 700_000)),
    ]
    revisits = {
        (1, "http://d/", "same"): 9,
        (None, "http://e/", "same"): 9,
        (3, "http://f/", None): 4,
    }
    manifest = write_archives(
        pages(spark, [*responses, *revisits]), output_dir, NOON
    ).collect()
    records = read_archives(spark, output_dir).collect()

    def count_bytes(html):
        return len((html or "").encode())

    actual = [
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload,
            r.payload_bytes,
            r.payload_digest,
        )
        for r in records
    ]
    assert in_order(actual) == in_order(
        [
            (page_id, "response", None, html.encode(), count_bytes(html), digest(html))
            for page_id, _, html in responses
        ]
        + [
            (page_id, "revisit", original_id, None, count_bytes(html), digest(html))
            for (page_id, _, html), original_id in revisits.items()
        ]
    )
    assert {record.url for record in records if record.page_id in (4, 5)} == {
        "about:blank",
        "http://%C3%A9/%0D%0APage-ID:%200",
    }
    assert {record.date for record in records} == {"2024-05-01T12:00:00Z"}
    assert sum(file.n_records for file in manifest) == len(records)
    with pytest.raises(ConfigurationError, match="not empty"):
        write_archives(pages(spark, responses[:1]), output_dir, NOON)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "http://a/", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    write_archives(
        pages(spark, rows), str(tmp_path), NOON, ArchiveSettings(min_revisit_bytes=4)
    )
    assert dict(
        read_archives(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    ) == {
        0: None,
        1: None,
        2: 3,
        3: None,
    }


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    rows = [tuple(page.values()) for page in load_fixture_rows("pages", "sf0.01")]
    write_archives(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        NOON,
        ArchiveSettings(sample_records=60),
    )
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = [
        archive[row.offset : row.offset + row.length]
        for row in read_archives(spark, str(tmp_path)).collect()
    ]
    records = [decompressor.decompress(frame) for frame in frames]
    assert len(records) == len(rows) and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )
    assert sum(map(len, frames)) < 0.75 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )

    # Deliberately truncate or corrupt the archive to check that the reader rejects it.
    for corrupted in (archive[:-3], archive[:6], archive[:-20] + bytes(20)):
        with pytest.raises(DataError):
            list(read_frames(io.BytesIO(corrupted)))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path), NOON).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_warc_round_trip_query_matches_source_pages(spark):
    expected = [
        (p["page_id"], len(p["html"].encode()), digest(p["html"]), "response", None)
        for p in load_fixture_rows("pages")
    ]
    assert in_order(
        queries.warc_round_trip(spark, get_fixture_folder("sf0.001")).collect()
    ) == in_order(expected)
