"""Keep the panel current while landed snapshot rows stream in.

The three landed tables arrive as one stream of (table, row as JSON) in any
batch sizes and order, late rows included. Each micro-batch

1. stages its rows in one pass under
   ``<store>/staged/table=<table>/snapshot_date=<d>/_batch=<id>``;
2. finds the snapshot dates whose panel inputs changed: quality or owner
   dates it touched, owner dates whose bridge pairing moved, and owner dates
   whose bridge snapshot it touched (alias choice, deduplication and the
   roll-up are all local to a date, so nothing else can change);
3. recomputes panel columns 1-11 for those dates only and replaces their
   partitions of ``<store>/base``;
4. recomputes the lags of the agencies present on those dates and replaces,
   in ``<store>/panel``, exactly the date partitions holding rows that
   differ.

Every write replaces a whole partition keyed by the batch or the date, so a
batch replayed after a restart from the streaming checkpoint leaves the same
files: no update is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.linkage import bridge_distinct, bridge_join, owner_records, prepare_ownership, snapshot_pairing
from ..operators.panel import PANEL_COLUMNS, add_lags, attach_ownership
from ..operators.quality import prepare_quality
from ..schema import QUALITY_FIELDS
from ..sources.landed import DATE, alias_choices
from ..storage import read_parquet_if_exists, saved

TABLES = ("quality_history", "owner_history", "enrollment_history")
BATCH = "_batch"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return read_parquet_if_exists(spark, path)


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _rewrite_dates(rows: DataFrame, dates: list, path: str) -> None:
    """Replace the panel rows of whole dates, also of those that have none left.

    A row without an agency marks every date, so that its old partition is replaced.
    """
    marks = rows.sparkSession.createDataFrame([(d,) for d in dates], f"{DATE} date")
    _replace_partitions(rows.unionByName(marks, allowMissingColumns=True), path, DATE)


def _read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    stored = _read(spark, path)
    return None if stored is None else stored.where("ccn is not null")


def as_row_stream(stream: DataFrame, table: str) -> DataFrame:
    """One landed table's stream as (table, landed_at, row JSON) for the union."""
    return stream.select(
        F.lit(table).alias("table"), F.col("landed_at"), F.to_json(F.struct(*stream.columns)).alias("row")
    )


def _staged(spark: SparkSession, store: str, table: str, schema: StructType, upto: int, inclusive: bool) -> DataFrame:
    df = _read(spark, f"{store}/staged")
    if df is None:
        return spark.createDataFrame([], schema)
    keep = F.col(BATCH) <= upto if inclusive else F.col(BATCH) < upto
    # The date is read from the partition, so that filters on it skip files.
    columns = [DATE if c == DATE else F.col(f"{table}.{c}") for c in schema.fieldNames()]
    return df.where(keep & (F.col("table") == table)).select(*columns)


def _dates(df: DataFrame) -> list:
    return [r[0] for r in df.select(DATE).distinct().collect()]


def process_batch(batch: DataFrame, batch_id: int, store: str, schemas: dict[str, StructType]) -> None:
    """Apply one micro-batch of landed rows to the maintained panel."""
    spark = batch.sparkSession
    # Each row has the values of its own table. Staged by date and batch: later
    # batches read only the dates they touch, and a replay rewrites exactly its
    # own partitions.
    own = [F.when(F.col("table") == t, F.from_json("row", schemas[t])).alias(t) for t in TABLES]
    rows = batch.select("table", *own).select(
        "*", F.coalesce(*[F.col(f"{t}.{DATE}") for t in TABLES]).alias(DATE), F.lit(batch_id).cast("long").alias(BATCH)
    )
    _replace_partitions(rows, f"{store}/staged", "table", DATE, BATCH)
    staged = _read(spark, f"{store}/staged")
    if staged is None:
        return
    landed = staged.where(F.col(BATCH) == batch_id).select("table", DATE).distinct().collect()
    arrived = {t: [r[DATE] for r in landed if r["table"] == t] for t in TABLES}
    now = {t: _staged(spark, store, t, schemas[t], batch_id, True) for t in TABLES}
    before = {t: _staged(spark, store, t, schemas[t], batch_id, False) for t in TABLES}

    pairing = snapshot_pairing(now["owner_history"], now["enrollment_history"])
    old_pairing = snapshot_pairing(before["owner_history"], before["enrollment_history"]).select(
        "owner_date", F.col("bridge_date").alias("_old")
    )
    moved = pairing.join(old_pairing, "owner_date", "full_outer").where(
        ~F.col("bridge_date").eqNullSafe(F.col("_old"))
    )
    rebridged = pairing.where(F.col("bridge_date").isin(arrived["enrollment_history"]))
    affected = set(arrived["quality_history"]) | set(arrived["owner_history"])
    affected |= {r[0] for r in moved.select("owner_date").union(rebridged.select("owner_date")).collect()}
    if not affected:
        return
    # Dates without an agency key or rating so far wait for the rows that bring them.
    choices = alias_choices(now["quality_history"].where(F.col(DATE).isin(sorted(affected))), QUALITY_FIELDS)
    ready = choices.where(F.col("_alias_ccn").isNotNull() & F.col("_alias_quality_star").isNotNull())
    dates = sorted(_dates(ready))
    if not dates:
        return

    quality = prepare_quality(now["quality_history"].where(F.col(DATE).isin(dates)))
    owners = owner_records(now["owner_history"].where(F.col(DATE).isin(dates)))
    linked = bridge_join(owners, bridge_distinct(now["enrollment_history"]), pairing)
    base = saved(attach_ownership(quality, prepare_ownership(linked)), "panel-base")
    agencies = base.select("ccn")
    stored = _read_rows(spark, f"{store}/base")
    if stored is not None:
        # Agencies that these dates no longer have lose their rows there.
        agencies = agencies.union(stored.where(F.col(DATE).isin(dates)).select("ccn"))
    agencies = saved(agencies.distinct(), "panel-agencies")
    _rewrite_dates(base, dates, f"{store}/base")

    history = _read_rows(spark, f"{store}/base").join(agencies, "ccn", "left_semi")
    fresh = saved(add_lags(history.select(*PANEL_COLUMNS[:11])), "panel-fresh")
    current = _read_rows(spark, f"{store}/panel")
    if current is None:
        _rewrite_dates(fresh, dates, f"{store}/panel")
        return
    current = current.select(*PANEL_COLUMNS)
    outdated = current.join(agencies, "ccn", "left_semi").select(*PANEL_COLUMNS)
    changed_dates = _dates(fresh.exceptAll(outdated).union(outdated.exceptAll(fresh)))
    if not changed_dates:
        return
    touched = F.col(DATE).isin(changed_dates)
    kept = current.where(touched).join(agencies, "ccn", "left_anti").select(*PANEL_COLUMNS)
    rewritten = saved(kept.unionByName(fresh.where(touched)), "panel-rewritten")
    _rewrite_dates(rewritten, changed_dates, f"{store}/panel")


def start(
    streams: dict[str, DataFrame], store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the panel from one stream per landed table."""
    schemas = {t: streams[t].schema for t in TABLES}
    rows = None
    for t in TABLES:
        tagged = as_row_stream(streams[t], t)
        rows = tagged if rows is None else rows.unionByName(tagged)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, store, schemas)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintained_panel(spark: SparkSession, store: str) -> DataFrame:
    """The panel as maintained so far."""
    return _read_rows(spark, f"{store}/panel").select(*PANEL_COLUMNS)
