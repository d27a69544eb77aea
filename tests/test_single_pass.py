"""Jobs read what is costly to compute once, and leave no files of finished steps behind.

The rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapshot_panel import jobs
from snapshot_panel.operators.research import ownership_effect_estimate
from snapshot_panel.sources.landed import CARRIED, Field, conform, distinct_records
from snapshot_panel.storage import saved
from snapshot_panel.streaming import panel as panel_stream

DAYS = [dt.date(2030, 1, 2), dt.date(2030, 4, 2), dt.date(2030, 7, 2)]


def counted(spark, table, column):
    """``table`` and a counter of how often its rows are computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    kind = table.schema[column].dataType
    return table.withColumn(column, F.udf(count, kind).asNondeterministic()(column)), seen


def test_the_effect_estimate_reads_the_panel_once(spark):
    rows = [(f"{a:06}", day, a % 2 == 1 and k > 0, 1, 3.0 + (a % 2) * k, 2.0) for a in range(4) for k, day in enumerate(DAYS)]
    schema = "ccn string, snapshot_date date, any_financial_owner boolean, owner_count long, quality_star double, survey_star double"
    panel, seen = counted(spark, spark.createDataFrame(rows, schema), "ccn")
    found = {r.outcome: r for r in ownership_effect_estimate(panel).collect()}
    assert found["quality_star"].estimate == pytest.approx(1.5)
    assert seen.value == len(rows)


def test_records_are_sorted_once_to_find_repeats(spark):
    rows = [(DAYS[0], 0, "7", dt.datetime(2030, 1, 2, 9)), (DAYS[0], 0, "8", dt.datetime(2030, 1, 2, 8))]
    table = spark.createDataFrame(rows, "snapshot_date date, row_ordinal long, ccn string, landed_at timestamp_ntz")
    records = distinct_records(table)
    assert [r.ccn for r in records.collect()] == ["8"]
    plan = distinct_records(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_saved_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name and name.endswith(".data")}

    before = shuffle_files()
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffle_files() - before
    assert table.count() == 7


def test_records_of_files_are_not_compared_for_repeats(spark):
    table = spark.createDataFrame([(DAYS[0], 0, "7", ["ccn"])], f"snapshot_date date, row_ordinal long, ccn string, {CARRIED} array<string>")
    plan = conform(table, (Field("ccn", ("ccn",)),))._jdf.queryExecution().optimizedPlan().toString()
    assert "min(struct" not in plan


def test_revisions_build_no_later_dates(spark, small, monkeypatch):
    monkeypatch.setattr(jobs.research, "panel_revisions", lambda old, new, as_of: new)
    newest = jobs.panel_revisions(spark, small, "2025-02-01 00:00:00").agg(F.max("snapshot_date")).first()[0]
    assert newest <= dt.date(2025, 2, 1)


@pytest.mark.parametrize(
    ("job", "stream", "tables"),
    [
        (jobs.incremental_panel_update, panel_stream, panel_stream.TABLES),
    ],
)
def test_small_files_share_a_batch(spark, small, scratch, monkeypatch, job, stream, tables):
    for table in tables:
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    batches, process = [], stream.process_batch

    def counting(batch, batch_id, *rest):
        batches.append(batch_id)
        process(batch, batch_id, *rest)

    monkeypatch.setattr(stream, "process_batch", counting)
    assert job(spark, scratch).count() > 0
    assert batches == [0]
