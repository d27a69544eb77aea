"""Questions that researchers put to the finished panel."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.landed import DATE
from ..storage import saved
from .panel import PANEL_COLUMNS

OUTCOMES = ("quality_star", "survey_star")
ROW = ["ccn", DATE]


def panel_revisions(old: DataFrame, new: DataFrame, as_of: str) -> DataFrame:
    """Rows of an earlier panel that a later build adds, removes or changes.

    Only dates up to ``as_of`` count; later ones are growth. Two NULLs are
    equal. ``changed_columns`` names the unequal columns of changed rows.
    """
    values = sorted(c for c in PANEL_COLUMNS if c not in ROW)
    known = F.col(DATE) <= dt.datetime.fromisoformat(as_of).date()
    sides = [panel.where(known).select(*ROW, F.struct(*values).alias(name)) for panel, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], ROW, "full_outer")
    unequal = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values]
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(in_both, F.array_compact(F.array(*unequal))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(*ROW, change.alias("change"), changed.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def _date_effects(rows: DataFrame) -> list[tuple]:
    """(outcome, date, effect on the outcome, effect on the flag) of least-squares fits with agency effects.

    Taking out agency means leaves one equation for each date. Agencies seen on
    the same dates add the same to the equations and are counted together, so
    the driver gets a square table with a row for each date.
    """
    spans = rows.groupBy("outcome", "ccn").agg(
        F.sort_array(F.collect_list(DATE)).alias("dates"), F.avg("rating").alias("rating"), F.avg("owned").alias("owned")
    )
    alike = spans.groupBy("outcome", "dates").agg(F.count("*").alias("agencies"))
    shared = (
        alike.select("outcome", "dates", (F.col("agencies") / F.size("dates")).alias("weight"), F.explode("dates").alias("a"))
        .select("outcome", "a", "weight", F.explode("dates").alias("b"))
        .groupBy("outcome", "a", "b")
        .agg(F.sum("weight").alias("weight"))
        .collect()
    )
    means = spans.select("outcome", "ccn", F.col("rating").alias("mean_rating"), F.col("owned").alias("mean_owned"))
    sums = (
        rows.join(means, ["outcome", "ccn"])
        .groupBy("outcome", DATE)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("rating") - F.col("mean_rating")).alias("rating"),
            F.sum(F.col("owned") - F.col("mean_owned")).alias("owned"),
        )
        .collect()
    )
    effects = []
    for outcome in OUTCOMES:
        own = sorted((r for r in sums if r["outcome"] == outcome), key=lambda r: r[DATE])
        place = {r[DATE]: k for k, r in enumerate(own)}
        system = np.diag([float(r["n"]) for r in own])
        for r in shared:
            if r["outcome"] == outcome:
                system[place[r["a"]], place[r["b"]]] -= r["weight"]
        # All dates moved alike leave the fit as it is; without a clear cut-off that direction is rounding error, magnified.
        fitted = np.linalg.pinv(system, rcond=1e-10) @ np.array([[r["rating"], r["owned"]] for r in own]) if own else []
        effects += [(outcome, r[DATE], *map(float, pair)) for r, pair in zip(own, fitted, strict=True)]
    return effects


def ownership_effect_estimate(panel: DataFrame) -> DataFrame:
    """How far ratings move with a financial owner, net of agency and date effects.

    Least squares over panel rows with owner data, for each outcome: its
    coefficient of ``any_financial_owner`` beside effects of the agency and of
    the date, with a standard error clustered by agency. Both are NULL where
    the flag never changes in a way that those effects don't explain.
    """
    spark = panel.sparkSession
    ratings = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("rating")) for o in OUTCOMES]))
    rows = (
        panel.where("owner_count > 0")
        .select("ccn", DATE, F.col("any_financial_owner").cast("double").alias("owned"), ratings.alias("r"))
        .select("ccn", DATE, "owned", "r.outcome", "r.rating")
        .where("rating is not null")
    )
    # Several aggregations read these rows; written out, the panel is built once.
    rows = saved(rows, "ratings-with-owners")
    effects = spark.createDataFrame(_date_effects(rows), f"outcome string, {DATE} date, of_rating double, of_owned double")
    agency = Window.partitionBy("outcome", "ccn")
    left = rows.join(effects, ["outcome", DATE]).select(
        "outcome", "ccn", (F.col("rating") - F.col("of_rating")).alias("y"), (F.col("owned") - F.col("of_owned")).alias("x")
    )
    left = left.select("outcome", "ccn", (F.col("y") - F.avg("y").over(agency)).alias("y"), (F.col("x") - F.avg("x").over(agency)).alias("x"))
    clusters = left.groupBy("outcome", "ccn").agg(
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.count("*").alias("n")
    )
    totals = clusters.groupBy("outcome").agg(
        F.sum("xy").alias("all_xy"), F.sum("xx").alias("all_xx"), F.sum("n").alias("observations"), F.count("*").alias("agencies")
    )
    # What is left of a flag that the effects explain is rounding error.
    told = F.col("all_xx") > 1e-12 * F.col("observations")
    fits = totals.withColumn("estimate", F.when(told, F.col("all_xy") / F.col("all_xx")))
    spread = (
        clusters.join(fits.select("outcome", "estimate"), "outcome")
        .groupBy("outcome")
        .agg(F.sum(F.pow(F.col("xy") - F.col("estimate") * F.col("xx"), 2)).alias("spread"))
    )
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(fits.join(spread, "outcome"), "outcome", "left").select(
        "outcome",
        "estimate",
        F.when(F.col("estimate").isNotNull(), F.sqrt("spread") / F.col("all_xx")).alias("std_error"),
        F.coalesce("observations", F.lit(0)).alias("observations"),
        F.coalesce("agencies", F.lit(0)).alias("agencies"),
    )


def owner_quality_comparison(linked: DataFrame, panel: DataFrame) -> DataFrame:
    """Each owner's mean rating beside that of other agencies in the same states.

    An agency's peers are the rated agencies of its state and date that the
    owner doesn't hold. Their mean comes from the state's totals less the
    owner's own, so no agencies are paired. ``peer_quality_star`` is the mean
    over the owner's rated agencies that have peers.
    """
    rated, total = F.count("quality_star"), F.coalesce(F.sum("quality_star"), F.lit(0.0))
    agencies = panel.select(*ROW, F.struct("state").alias("place"), "quality_star")
    states = agencies.groupBy(DATE, "place").agg(rated.alias("all_rated"), total.alias("all_stars"))
    held = linked.where("owner_id is not null").select("owner_id", *ROW).distinct().join(agencies, ROW)
    own = held.groupBy("owner_id", DATE, "place").agg(
        F.count("*").alias("agencies"), rated.alias("rated"), total.alias("stars")
    )
    peers = F.col("all_rated") - F.col("rated")
    compared = own.join(states, [DATE, "place"]).select(
        "*",
        F.when(peers > 0, F.col("rated")).alias("weight"),
        F.when(peers > 0, F.col("rated") * (F.col("all_stars") - F.col("stars")) / peers).alias("peer_stars"),
    )
    mean = lambda stars, count: F.try_divide(F.sum(stars), F.sum(count))
    return compared.groupBy("owner_id", DATE).agg(
        F.sum("agencies").alias("agencies"),
        F.sum("rated").alias("rated"),
        mean("stars", "rated").alias("mean_quality_star"),
        mean("peer_stars", "weight").alias("peer_quality_star"),
    )
