import base64
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapshot_panel.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (5, "http://a.example/5", "<p>same</p>"),
    (3, "http://a.example/3", "<p>other é</p>"),
    (4, None, None),
    (6, "http://a.example/6", ""),
    (5, "http://a.example/5", "<p>same</p>"),
    (None, "http://a.example/none", "x" * 300_000),
]


@pytest.fixture()
def archive(spark, scratch):
    def write(rows, **options):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit("clash"))
        warc.write_archive(pages, f"{scratch}/archive", **options)
        return warc.read_archive(spark, f"{scratch}/archive"), f"{scratch}/archive"

    return write


def test_every_capture_reads_back(archive):
    records, path = archive(PAGES)
    rows = records.collect()
    assert len(rows) == len(PAGES)
    by_id = {(r.record_id, r.record_type): r for r in rows}
    payload = "<p>same</p>".encode()
    assert by_id["1", "revisit"].refers_to == "5"
    assert by_id["1", "revisit"].payload == payload
    assert by_id["5", "response"].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # One of two equal rows holds the payload, the other refers to it.
    assert by_id["5", "revisit"].refers_to == "5"
    assert by_id["4", "revisit"].payload_bytes == 0
    assert by_id["6", "response"].refers_to is None
    assert by_id[None, "response"].payload_bytes == 300_000


def test_records_follow_the_format(archive):
    records, _ = archive(PAGES)
    for row in records.collect():
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert int(fields[b"Content-Length"]) == len(rest) - 4
        assert rest.partition(b"\r\n\r\n")[2][:-4] == (b"" if row.record_type == "revisit" else bytes(row.payload))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_capture_times_are_in_utc(archive, spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 UTC of a day on which New York's clocks skip 02:30.
        records, _ = archive(PAGES[:1], captured_at=F.timestamp_seconds(F.lit(1710037800)))
        assert b"\r\nWARC-Date: 2024-03-10T02:30:00Z\r\n" in bytes(records.first().record)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_payloads_are_stored_once_and_small_ones_never_shared(archive, spark):
    records, path = archive(PAGES, min_shared_bytes=1)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    assert {r.record_type for r in records.where("payload_bytes = 0").collect()} == {"response"}


def test_damaged_payload_fails(archive, spark, scratch):
    _, path = archive(PAGES)
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"changed")).write.parquet(f"{scratch}/bad/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{scratch}/bad/records")
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_archive(spark, f"{scratch}/bad").collect()


def test_no_pages(archive):
    records, _ = archive([])
    assert records.count() == 0
