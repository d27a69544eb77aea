"""A content-addressed archive of web captures.

The archive is two Parquet tables. ``payloads`` holds every distinct payload
once, under its SHA-256. ``records`` holds one row per capture: the exact bytes
of its WARC and HTTP headers and the payload's key. A join of both gives the
original WARC records back. Each payload is hashed again when it is read, so
damaged bytes stop the job instead of reaching a result.

Copies of a payload are ``revisit`` records that refer to the one ``response``
holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..storage import run_folder

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base 32: four groups of 40 bits, eight characters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _utc_text(time: Column) -> Column:
    """``time`` in UTC, whatever the session's time zone, as in 2024-05-01T12:00:00Z."""
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(time))
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + since_1970
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))


def _header_block() -> Column:
    """WARC and HTTP headers of a record, up to the first payload byte."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), "[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_name(F.col("id")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), F.col("refers_to")))
        .otherwise(""),
        F.lit("\r\nWARC-Date: "),
        _utc_text(F.col("captured_at")),
        F.lit("\r\nWARC-Target-URI: "),
        uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"),
        F.lit("\r\n\r\n"),
        http,
    ).cast("binary")


def write_archive(
    captures: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    min_shared_bytes: int = 0,
    captured_at: Column | None = None,
) -> None:
    """Write one record per row of ``captures`` to a new archive at ``path``.

    Of the captures with equal payloads of at least ``min_shared_bytes``, the
    one with the largest id is the response and the others revisit it; smaller
    payloads are always responses. Ties on the id go to the largest URI, and
    of fully repeated rows one is the response.

    A NULL payload is stored as an empty one, a NULL id or URI as an empty
    header field (a NULL id ranks lowest). A missing ``captured_at`` means now.
    """
    rows = captures.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{uri_col}`").alias("uri"),
        F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b"")).alias("payload"),
        F.coalesce(F.lit(None) if captured_at is None else captured_at, F.current_timestamp()).alias("captured_at"),
    ).withColumn("key", F.unhex(F.sha2("payload", 256)))

    # Copies meet only after each task has reduced its own to one.
    rows.groupBy("key").agg(
        F.any_value("payload").alias("payload"), F.max(F.struct("id", "uri")).alias("holder")
    ).select(
        "key", "payload", "holder", F.octet_length("payload").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("sha1")
    ).write.parquet(f"{path}/payloads")

    held = captures.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    copies = rows.groupBy("id", "uri", "key").agg(F.count(F.lit(1)).alias("copies"), F.max("captured_at").alias("captured_at"))
    first = F.struct("id", "uri").eqNullSafe(F.col("holder")) & (F.col("copy") == 1)
    copies.join(held, "key").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).withColumn(
        "refers_to", F.when(~first & (F.col("payload_bytes") >= min_shared_bytes), _record_name(F.col("holder.id")))
    ).select(_header_block().alias("header"), "key").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, with fields read from their stored headers.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_digest`` and ``payload_bytes`` (both taken from the stored
    payload), ``payload``, and ``record``, the original WARC record. Only what
    a query selects moves through the join. A payload that no longer matches
    its key, or a header whose digest differs from it, fails the job.
    """
    payload = F.col("payload")
    intact = F.unhex(F.sha2(payload, 256)) == F.col("key")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "key",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, sha1_base32(payload))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("key"))))
        .alias("payload_digest"),
    )
    header = F.col("header").cast("string")

    def field(name: str, value: str = "(.*?)") -> Column:
        return F.nullif(F.regexp_extract(header, f"\r\n{name}: {value}\r\n", 1), F.lit(""))

    stated = field("WARC-Payload-Digest", "sha1:(.*?)")
    revisit = field("WARC-Type") == "revisit"
    return spark.read.parquet(f"{path}/records").join(payloads, "key").select(
        field("WARC-Record-ID", "<urn:capture:(.*?)>").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:capture:(.*?)>").alias("refers_to"),
        field("WARC-Target-URI").alias("target_uri"),
        F.when(stated == F.col("payload_digest"), F.col("payload_digest"))
        .otherwise(F.raise_error(F.lit("header and payload digests differ")))
        .alias("payload_digest"),
        "payload_bytes",
        "payload",
        F.concat("header", F.when(revisit, F.lit(b"")).otherwise(payload), F.lit(b"\r\n\r\n")).alias("record"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back, and report each record."""
    path = run_folder(spark, "page-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
