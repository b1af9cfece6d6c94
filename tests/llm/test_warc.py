import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayline.errors import StorageError
from quayline.llm.jobs import archive_round_trip
from quayline.llm.plain_sql import ARCHIVED_PAGES
from quayline.llm.warc_reader import read_warc, resolve_revisits
from quayline.llm.warc_writer import write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    random_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, frame, sorted_rows

PAGE = f"<p>{random_text(1, 40)}</p>"


def make_gzip_member(payload, level=6, fields=b"WARC-Type: resource\r\n"):
    return gzip.compress(
        b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (fields, len(payload), payload),
        level,
    )


def collect_payloads(records_df):
    return [
        row.error or bytes(row.payload)
        for row in sorted(records_df.collect(), key=lambda row: row.offset)
    ]


def test_round_trip_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        archive_round_trip(spark, sample_dir), run_sql(sample_dir, ARCHIVED_PAGES)
    )


def test_duplicates_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path, as_if_large
):
    htmls = [
        *EDGE_CASE_TEXTS,
        *[PAGE] * 30,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        None,
    ]
    pages = [
        (-index, f"http://example.org/{index}", html)
        for index, html in enumerate(htmls)
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    result_rows = sorted_rows(
        archive_round_trip(spark, data_dir, str(tmp_path / "with space %41"))
    )
    assert_same_rows(result_rows, run_sql(data_dir, ARCHIVED_PAGES))
    assert sum(row[3] == "revisit" for row in result_rows) == 30


def test_null_ids_ties_and_duplicate_rows(spark, tmp_path):
    pages = [
        (None, None, PAGE),
        (5, "b", PAGE),
        (5, "a", PAGE),
        (5, "a", PAGE),
        (None, "c", "small"),
    ]
    result_df = archive_round_trip(spark, write_corpus(tmp_path, pages=pages)).select(
        "page_id", "record_type", "refers_to"
    )
    expected = [
        (None, "revisit", 5),
        (5, "revisit", 5),
        *[(5, "response", None)] * 2,
        (None, "response", None),
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archive_round_trip(spark, write_corpus(tmp_path)).count() == 0


def test_writes_standard_warc_and_prevents_url_header_injection(spark, root):
    pages_df = frame(
        spark, [(1, "http://example.org/ü\r\nWARC-Type: x", "<b>")], SCHEMAS["pages"]
    )
    colliding_cols_df = pages_df.withColumns(
        dict.fromkeys(["page", "payload", "key", "original"], F.lit(0))
    )
    assert (
        write_warc(colliding_cols_df, root, datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC))
        .first()
        .records
        == 1
    )
    (archive,) = Path(root).glob("*.warc.gz")
    header, http_header, payload, rest = (
        gzip.decompress(archive.read_bytes()).decode().split("\r\n\r\n")
    )
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and (
        payload,
        rest,
    ) == ("<b>", "")
    assert {
        "WARC-Date: 2025-01-02T03:04:05Z",
        "WARC-Target-URI: http://example.org/%C3%BC%0D%0AWARC-Type:%20x",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'<b>').hexdigest()}",
        f"Content-Length: {len(http_header) + 7}",
    } <= set(header.split("\r\n"))
    with pytest.raises(StorageError, match="not empty"):
        write_warc(pages_df, root)


def test_task_retry_leaves_no_partial_or_duplicate_records(spark, root):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")
            yield batch

    pages_df = spark.range(25_000, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    write_warc(pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema), root)
    assert tuple(
        read_warc(spark, root).agg(F.count("*"), F.count_distinct("record_id")).first()
    ) == (25_000, 25_000)


@pytest.mark.parametrize("range_bytes", [997, 20_000, 70_001, None])
def test_records_are_read_exactly_once_when_payloads_resemble_gzip_members(
    spark, tmp_path, range_bytes
):
    rng = random.Random(2)
    nested_members = b"".join(make_gzip_member(rng.randbytes(300)) for _ in range(400))
    payloads = [
        rng.randbytes(rng.choice([0, 10, 900, 5000])) + b"\x1f\x8b\x08\x00"
        for _ in range(90)
    ]
    payloads[30], payloads[60], payloads[-1] = (
        nested_members,
        rng.randbytes(150_000),
        make_gzip_member(b"inner"),
    )
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    (tmp_path / "empty.warc.gz").touch()
    assert collect_payloads(read_warc(spark, str(tmp_path), range_bytes)) == payloads


def test_reads_with_single_byte_ranges(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"one") + make_gzip_member(b"two") + make_gzip_member(b"")
    )
    assert collect_payloads(read_warc(spark, str(tmp_path), 1)) == [b"one", b"two", b""]


@pytest.mark.parametrize("range_bytes", [5000, None])
def test_corrupt_records_fail_the_job_or_are_reported_once(
    spark, tmp_path, range_bytes
):
    payloads = [random.Random(seed).randbytes(3000) for seed in range(60)]
    members = [make_gzip_member(payload) for payload in payloads]
    # Simulate corruption with an invalid checksum and a truncated file.
    members[40], members[-1] = members[40][:-8] + b"\0" * 8, members[-1][:100]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    for index in (40, -1):
        payloads[index] = (
            f"{len(members[index])} bytes are no gzip member of WARC records"
        )
    assert (
        collect_payloads(read_warc(spark, str(tmp_path), range_bytes, "report"))
        == payloads
    )
    with pytest.raises(Exception, match="is damaged at offset"):
        read_warc(spark, str(tmp_path), range_bytes).count()


def test_handles_third_party_headers_and_orphaned_revisit(spark, tmp_path, as_if_large):
    fields = b"warc-type:  revisit\r\nWARC-Refers-To: <urn:gone>\r\nNote: one\r\n\ttwo\r\nNOTE: three\r\n"
    (tmp_path / "a.warc.gz").write_bytes(make_gzip_member(b"", fields=fields))
    (record,) = resolve_revisits(read_warc(spark, str(tmp_path)), "payload").collect()
    assert (record.record_type, record.fields["note"], record.original) == (
        "revisit",
        "one two, three",
        None,
    )
