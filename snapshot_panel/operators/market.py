"""Who leaves the market, who holds it, and under whose ownership a rating was earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.landed import DATE, ORDINAL

# The measure whose period each rating describes.
MEASURES = {"quality_star": "QPC", "survey_star": "SRV"}


def agency_survival(panel: DataFrame) -> DataFrame:
    """Share of agencies that leave the panel for good after each date, by ownership on that date.

    ``survival`` multiplies the shares that stayed, up to and including the
    date. The last date has no successor and is left out; an agency that
    returns after a gap hasn't left.
    """
    ownership = F.when(F.col("owner_count") == 0, "unknown").when(F.col("any_financial_owner"), "financial").otherwise("other")
    last_seen = F.max(DATE).over(Window.partitionBy("ccn"))
    counts = (
        panel.select(DATE, ownership.alias("ownership"), (F.col(DATE) == last_seen).alias("last"))
        .groupBy("ownership", DATE)
        .agg(F.count("*").alias("agencies"), F.count_if("last").alias("exits"))
    )
    # At most three rows a date are left, so one task can see them all.
    final = F.max(DATE).over(Window.partitionBy(F.lit(0)))
    shares = counts.withColumn("final", final).where(F.col(DATE) < F.col("final"))
    shares = shares.select("ownership", DATE, "agencies", "exits", (F.col("exits") / F.col("agencies")).alias("exit_share"))
    so_far = Window.partitionBy("ownership").orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return shares.withColumn("survival", F.product(1 - F.col("exit_share")).over(so_far))


def market_concentration(panel: DataFrame, clusters: DataFrame) -> DataFrame:
    """How few competitors share each state's agencies on each date.

    Agencies of one cluster of shared owners are one competitor.
    ``concentration`` is the sum of the squared shares, 1 for a monopoly.
    Agencies without owner data are left out; a NULL state is one of its own.
    """
    held = panel.where("owner_count > 0").select(DATE, "ccn", "state").join(clusters.select(DATE, "ccn", "cluster_id"), [DATE, "ccn"])
    # Counting by competitor first keeps a firm with most agencies from filling one task.
    competitors = held.groupBy("state", DATE, "cluster_id").agg(F.count("*").alias("held"))
    totals = competitors.groupBy("state", DATE).agg(
        F.sum("held").alias("agencies"),
        F.count("*").alias("competitors"),
        F.max("held").alias("largest"),
        F.sum(F.col("held") * F.col("held")).alias("squares"),
    )
    return totals.select(
        "state",
        DATE,
        "agencies",
        "competitors",
        (F.col("largest") / F.col("agencies")).alias("largest_share"),
        (F.col("squares") / (F.col("agencies") * F.col("agencies"))).alias("concentration"),
    )


def _days(start, end):
    return F.greatest(F.datediff(end, start) + 1, F.lit(0)).cast("long")


def ownership_exposure(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """How many days of each rating's measurement period the agency had a financial owner.

    What a panel row with owner data says holds until the next such row of the
    agency; before the first, ownership is unknown. ``periods`` are parsed
    measurement periods. Days and dates are NULL where a pull states no valid
    period for the rating.
    """
    ratings = [
        F.struct(F.lit(outcome).alias("outcome"), F.lit(code).alias("measure_code"), F.col(outcome).alias("rating"))
        for outcome, code in MEASURES.items()
    ]
    agency = Window.partitionBy("ccn")
    later = agency.orderBy(DATE).rowsBetween(1, Window.unboundedFollowing)
    known = F.when(F.col("owner_count") > 0, F.col(DATE))
    owned = F.when(
        known.isNotNull() & F.col("any_financial_owner"), F.struct(known.alias("first"), F.date_sub("next_known", 1).alias("last"))
    )
    # An agency has one row a pull, so its list of stretches stays short.
    agencies = (
        panel.withColumn("next_known", F.min(known).over(later))
        .withColumn("stretch", owned)
        .withColumn("known_from", F.min(known).over(agency))
        .withColumn("stretches", F.collect_list("stretch").over(agency))
    )
    # Only then are the ratings dealt out; before, each row's stretch would count once for every rating.
    rows = agencies.select("ccn", DATE, "known_from", "stretches", F.explode(F.array(*ratings)).alias("r"))
    stated = (
        periods.where("period_start <= period_end")
        .groupBy(DATE, "measure_code")
        .agg(F.min(F.struct(ORDINAL, "period_start", "period_end")).alias("period"))
        .select(DATE, "measure_code", "period.period_start", "period.period_end")
    )
    start, end = F.col("period_start"), F.col("period_end")
    # greatest and least pass over NULL: a stretch without an end lasts.
    financial = F.aggregate(
        "stretches", F.lit(0).cast("long"), lambda days, s: days + _days(F.greatest(s["first"], start), F.least(s["last"], end))
    )
    known_days = F.when(F.col("known_from").isNull(), 0).otherwise(_days(F.greatest("known_from", start), end))
    return (
        rows.select("ccn", DATE, "known_from", "stretches", "r.*")
        .where("rating is not null")
        .join(stated, [DATE, "measure_code"], "left")
        .select(
            "ccn",
            DATE,
            "outcome",
            "rating",
            "period_start",
            "period_end",
            F.when(start.isNotNull(), _days(start, end)).alias("period_days"),
            F.when(start.isNotNull(), known_days).alias("known_days"),
            F.when(start.isNotNull(), financial).alias("financial_days"),
        )
    )
