"""All archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import hashlib
import random

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.builders import pages
from tickloom.llm import queries, warc


def record(payload: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, no_broadcasts
):
    large_text = "é" * 500
    small_text = "x" * 999
    nested_warc_text = record(b"inner").decode() * 2
    rows = [
        (n, f"http://a.example/{n}", text)
        for n, text in enumerate(
            [large_text, large_text, small_text, small_text, None, "", nested_warc_text]
        )
    ]
    rows += [
        rows[1],
        (None, None, large_text),
        (9, "http://a.example/\r\nPage-ID: 1\r\n\r\n", "y" * 3_000_000),
    ]
    rows += [(10, "http://a.example/WARC/1.1/", "\r\n\r\n")]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    def expected_row(page_id, _, text):
        payload = (text or "").encode()
        is_revisit = text == large_text and page_id != 1
        record_type, refers_to = ("revisit", 1) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    result = collect_sorted_rows(queries.archived_pages(spark, str(tmp_path)))
    assert sorted(result, key=str) == sorted(
        (expected_row(*row) for row in rows), key=str
    )


def test_written_records_conform_to_warc_format(spark, tmp_path):
    warc.write_warc(
        pages(spark, [(1, "http://a.example/", "é")]),
        f"{tmp_path}/out",
        "2025-01-01T00:00:00Z",
    )
    header, _, body = b"".join(
        file.read_bytes() for file in tmp_path.glob("out/*.warc")
    ).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and {
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Type",
    } <= set(fields)
    assert int(fields["Content-Length"]) == len(body) - 4 and body.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )


def test_magic_bytes_inside_payloads_are_ignored_across_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2500")
    rng = random.Random(1)
    plain_record = record(b"plain")
    edge_cases = [
        b"plain",
        plain_record,
        plain_record * 120,
        plain_record[:-4],
        b"WARC/1.WARC/1.",
        record(b"x" * 200)[:60],
        b"",
    ]
    payloads = [
        part
        for payload in edge_cases
        for part in (payload, rng.randbytes(rng.randrange(900)))
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(payload)) for payload in payloads)
    )
    assert collect_sorted_rows(
        warc.read_warc(spark, str(tmp_path)), "payload"
    ) == sorted((payload,) for payload in payloads * 2)


def test_truncated_archive_raises_when_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(
        record(b"first") + record(record(b"inner") + b"lost")[:-6]
    )
    with pytest.raises(
        warc.CorruptArchiveError, match=f"byte {len(record(b'first'))} "
    ):
        warc.read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        warc.read_warc(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"first",)]


def test_empty_input_produces_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
