"""Ready-to-run jobs over a folder of landed tables.

Every job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Jobs that write
outputs put them in a fresh run folder under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import text
from .operators import audit, linkage, market, owners, panel, quality, research
from .plans import full_snapshots, refresh, resume, store
from .plans.build import NoQualitySnapshot, panel_from_history
from .plans.build import build_from_snapshots as _build_from_snapshots
from .schema import (
    ENROLLMENT_FIELDS,
    FIELDS_BY_TABLE,
    KEY_ALIASES,
    LANDED_TABLES,
    PCT_ALIASES,
    QUALITY_FIELDS,
    QUALITY_STAR_ALIASES,
    SURVEY_STAR_ALIASES,
)
from .sources import catalogs, files, landed, pages
from .sources.landed import DATE, ORDINAL
from .sources.tables import read_table
from .storage import run_folder, saved
from .streaming import pages as page_stream
from .streaming import panel as panel_stream


def _q(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_history")


def _o(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "owner_history")


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enrollment_history")


# Quality side ---------------------------------------------------------------


def prepare_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.prepare_quality(_q(spark, folder))


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_keep_first(_q(spark, folder))


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.snapshot_history(_q(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return quality.latest_snapshot(_q(spark, folder))


def suppression_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suppression_report(quality.prepare_quality(_q(spark, folder)))


# Owner side -----------------------------------------------------------------


def prepare_owners(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.prepare_owners(_o(spark, folder))


def bridge_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.bridge_distinct(_e(spark, folder))


def snapshot_pairing(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.snapshot_pairing(_o(spark, folder), _e(spark, folder))


def bridge_join(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.linked_owners(_o(spark, folder), _e(spark, folder))


def prepare_ownership(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.ownership_from_history(_o(spark, folder), _e(spark, folder))


# Panel ----------------------------------------------------------------------


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.build_panel(
        quality.prepare_quality(_q(spark, folder)),
        linkage.ownership_from_history(_o(spark, folder), _e(spark, folder)),
    )


def build_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the panel and summary; returns the written panel."""
    return _build_from_snapshots(
        spark, _q(spark, folder), _o(spark, folder), _e(spark, folder), run_folder(spark, "build")
    )


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return build_panel(spark, folder)


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return panel.panel_summary(_panel(spark, folder))


def transition_rows(spark: SparkSession, folder: str) -> DataFrame:
    return panel.transition_rows(_panel(spark, folder))


def summary_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return panel.summary_by_date(_panel(spark, folder))


def latest_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return panel.latest_panel_rows(_panel(spark, folder))


def rating_by_ownership_group(spark: SparkSession, folder: str) -> DataFrame:
    return panel.rating_by_ownership_group(_panel(spark, folder))


def declared_vs_detected(spark: SparkSession, folder: str) -> DataFrame:
    return panel.declared_vs_detected(_panel(spark, folder))


def financial_entry_rating_moves(spark: SparkSession, folder: str) -> DataFrame:
    return panel.financial_entry_rating_moves(_panel(spark, folder))


def panel_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return panel.panel_invariants(_panel(spark, folder))


def panel_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return panel.panel_coverage_gaps(_panel(spark, folder))


def panel_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The panel an earlier build saw: only rows landed by ``as_of``.

    ``as_of`` defaults to one late-landing window (seven days) after the
    newest quality pull, the point a scheduled build would treat that pull
    as final.
    """
    q, o, e = _q(spark, folder), _o(spark, folder), _e(spark, folder)
    if as_of is None:
        as_of = q.select(
            (F.max(DATE).cast("timestamp_ntz") + F.make_dt_interval(F.lit(audit.LATE_DAYS))).alias("_t")
        ).scalar()
    elif isinstance(as_of, str):
        as_of = F.lit(as_of).cast("timestamp_ntz")

    def kept(df: DataFrame) -> DataFrame:
        return df.where(F.col("landed_at") <= as_of)

    return panel.build_panel(
        quality.prepare_quality(kept(q)), linkage.ownership_from_history(kept(o), kept(e))
    )


# Owner reports ---------------------------------------------------------------


def _linked(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.linked_owners(_o(spark, folder), _e(spark, folder))


def owner_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return owners.owner_portfolio(_linked(spark, folder))


def top_owners(spark: SparkSession, folder: str) -> DataFrame:
    return owners.top_owners(owners.owner_portfolio(_linked(spark, folder)))


def owner_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return owners.owner_tenure(_linked(spark, folder))


def owner_set_changes(spark: SparkSession, folder: str) -> DataFrame:
    return owners.owner_set_changes(_linked(spark, folder))


def enrollment_changes(spark: SparkSession, folder: str) -> DataFrame:
    return owners.enrollment_changes(linkage.bridge_distinct(_e(spark, folder)))


def multi_ccn_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return owners.multi_ccn_enrollments(linkage.bridge_distinct(_e(spark, folder)))


def approx_distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    return owners.approx_distinct_owners(_linked(spark, folder))


def keyword_flag(spark: SparkSession, folder: str) -> DataFrame:
    return owners.keyword_flag_counts(linkage.prepare_owners(_o(spark, folder)))


def keyword_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return owners.keyword_hit_counts(linkage.prepare_owners(_o(spark, folder)))


def orphan_owner_report(spark: SparkSession, folder: str) -> DataFrame:
    o, e = _o(spark, folder), _e(spark, folder)
    return owners.orphan_owner_report(
        linkage.prepare_owners(o), linkage.bridge_distinct(e), linkage.snapshot_pairing(o, e)
    )


# Landed-table audits ---------------------------------------------------------


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table, fields in FIELDS_BY_TABLE.items():
        report = landed.resolve_aliases(read_table(spark, folder, table), fields, table)
        out = report if out is None else out.unionByName(report)
    return out


def key_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    q = audit.key_cleaning_report(_q(spark, folder), QUALITY_FIELDS[0], "quality_history")
    e = audit.key_cleaning_report(_e(spark, folder), ENROLLMENT_FIELDS[1], "enrollment_history")
    return q.unionByName(e)


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for table in ("quality_history", "owner_history", "enrollment_history"):
        report = audit.late_landing_report(read_table(spark, folder, table), table)
        out = report if out is None else out.unionByName(report)
    return out


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    tables = {key: read_table(spark, folder, table) for key, table in LANDED_TABLES.items()}
    return audit.snapshot_inventory(read_table(spark, folder, "source_registry"), tables)


def _columns(df: DataFrame, names: tuple[str, ...]) -> list[DataFrame]:
    return [df.select(n) for n in names if n in df.columns]


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    q, e = _q(spark, folder), _e(spark, folder)
    raw = audit.distinct_texts(_columns(q, KEY_ALIASES) + _columns(e, KEY_ALIASES), "raw_key")
    return audit.normalize_key_report(raw)


def lenient_numeric(spark: SparkSession, folder: str) -> DataFrame:
    q, o = _q(spark, folder), _o(spark, folder)
    ratings = QUALITY_STAR_ALIASES + SURVEY_STAR_ALIASES
    raw = audit.distinct_texts(_columns(q, ratings) + _columns(o, PCT_ALIASES), "raw_text")
    return audit.lenient_numeric_report(raw)


def measure_period_parse(spark: SparkSession, folder: str) -> DataFrame:
    return audit.measure_period_parse(read_table(spark, folder, "measure_periods"))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_rating_quantiles(quality.prepare_quality(_q(spark, folder)))


# Catalogs ----------------------------------------------------------------------


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_registry")


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_fetches")


def _winners(spark: SparkSession, folder: str) -> DataFrame:
    items = catalogs.catalog_items(_fetches(spark, folder))
    return catalogs.newest_match(catalogs.title_match_join(_registry(spark, folder), items))


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.catalog_scan(_fetches(spark, folder))


def distribution_id(spark: SparkSession, folder: str) -> DataFrame:
    items = catalogs.catalog_items(_fetches(spark, folder))
    return items.where(F.col("portal") == "pdc").select("run_date", "position", "dataset_id")


def uuid_from_url(spark: SparkSession, folder: str) -> DataFrame:
    items = catalogs.catalog_items(_fetches(spark, folder))
    return items.where(F.col("portal") == "dcat").select("run_date", "position", "dataset_id")


def title_match_join(spark: SparkSession, folder: str) -> DataFrame:
    items = catalogs.catalog_items(_fetches(spark, folder))
    matches = catalogs.title_match_join(_registry(spark, folder), items)
    return matches.select("run_date", "key", "position", "title", "modified")


def newest_match(spark: SparkSession, folder: str) -> DataFrame:
    return _winners(spark, folder).select("run_date", "key", "position", "title", "modified", "has_id")


def unresolved_sources(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.unresolved_sources(_registry(spark, folder), _fetches(spark, folder), _winners(spark, folder))


def title_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    registry, fetches = _registry(spark, folder), _fetches(spark, folder)
    unresolved = catalogs.unresolved_sources(registry, fetches, _winners(spark, folder))
    return catalogs.title_suggestions(unresolved, catalogs.catalog_items(fetches), registry)


def resolve_sources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolve all dataset ids and store them for the ingest."""
    path = f"{out_dir or run_folder(spark, 'resolved')}/dataset_ids"
    catalogs.resolve_sources(_registry(spark, folder), _fetches(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distribution_id_history(spark: SparkSession, folder: str) -> DataFrame:
    return catalogs.distribution_id_history(catalogs.resolved_ids(_winners(spark, folder)))


# Stored pages --------------------------------------------------------------------


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_validation(_pages(spark, folder))


def header_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    return pages.header_collisions(_pages(spark, folder))


def snake_case(spark: SparkSession, folder: str) -> DataFrame:
    return pages.snake_case_report(_pages(spark, folder))


def pull_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return pages.pull_outcomes(_pages(spark, folder), catalogs.resolved_ids(_winners(spark, folder)))


def ingest_snapshots(
    spark: SparkSession, folder: str, path: str | None = None, max_pages: int = 0, overwrite: bool = False
) -> DataFrame:
    """Store every source and date of the pull as one snapshot; return the records as stored.

    Refuses to replace a snapshot that the store at ``path`` holds already,
    unless ``overwrite`` is set.
    """
    path = path or run_folder(spark, "ingest")
    records = pages.ingest_records(_pages(spark, folder), max_pages)
    written = store.land([records], path, overwrite)
    stored = store.read_snapshots(spark, path)
    return records.limit(0) if stored is None else stored.join(written, ["source_key", DATE], "left_semi").select(*records.columns)


def land_full_snapshots(
    spark: SparkSession, folder: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Store the pull with every delivered column; report which are new, kept or gone."""
    path = path or run_folder(spark, "full-snapshots")
    records = pages.ingest_records(_pages(spark, folder))
    return full_snapshots.land_full_snapshots(records, _history(spark, folder), path, overwrite)


def _history(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "hha_quality": _q(spark, folder),
        "hha_owners": _o(spark, folder),
        "hha_enrollments": _e(spark, folder),
    }


NUMBERS_FROM = "2025-01-01"


def build_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as dated files, each with its own columns, and build the panel from them.

    Ratings and percentages are text at first and numbers in later files.
    """
    path = run_folder(spark, "snapshot-files")
    tables = {}
    for key, table in _history(spark, folder).items():
        numeric = (*QUALITY_STAR_ALIASES, *SURVEY_STAR_ALIASES, *PCT_ALIASES)
        numbers = {c: text.lenient_numeric(c) for c in numeric if c in table.columns}
        files.write_snapshot_files(table, path, key, numbers, NUMBERS_FROM)
        tables[key] = files.read_snapshot_files(spark, path, key)
    if tables["hha_quality"] is None:
        raise NoQualitySnapshot("no quality snapshot has landed; nothing to build")
    return _rebuild(spark, tables, "panel-of-files")


def _rebuild(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> DataFrame:
    return _build_from_snapshots(
        spark,
        tables["hha_quality"],
        tables.get("hha_owners"),
        tables.get("hha_enrollments"),
        run_folder(spark, job),
    )


def quarterly_refresh(spark: SparkSession, folder: str, max_pages: int = 0) -> DataFrame:
    """Ingest the newest pull, land it next to the history, rebuild everything."""
    path = run_folder(spark, "snapshots")
    tables = refresh.refresh_history(spark, _pages(spark, folder), _history(spark, folder), path, max_pages)
    return _rebuild(spark, tables, "refresh")


def full_run(spark: SparkSession, folder: str, max_pages: int = 0) -> DataFrame:
    """Resolve ids from the newest catalog fetch, ingest matching pages, rebuild.

    Page series whose dataset id differs from the resolved one are skipped; a
    table of outcomes lists every series of the pull.
    """
    fetches = _fetches(spark, folder)
    newest = fetches.select(F.max("run_date")).scalar()
    # Written out: the catalogs are searched once, and the pages parsed once, for both steps below.
    resolved = saved(
        catalogs.resolve_sources(_registry(spark, folder), fetches.where(F.col("run_date") == newest)), "resolved-ids"
    )
    pulled = pages.read_pages(_pages(spark, folder).where(F.col("run_date") == newest))
    wanted = resolved.select(F.col("key").alias("source_key"), "dataset_id", "run_date")
    api = pulled.join(wanted, ["source_key", "dataset_id", "run_date"], "left_semi")
    run = run_folder(spark, "full-run")
    # What was skipped or quarantined, and why, stands beside the snapshots.
    pages.pull_outcomes(pulled.drop("body"), resolved).write.parquet(f"{run}/outcomes")
    tables = refresh.refresh_history(spark, api, _history(spark, folder), f"{run}/snapshots", max_pages)
    return _rebuild(spark, tables, "full-run-panel")


def snapshot_upsert(spark: SparkSession, folder: str, overwrite: bool = True) -> DataFrame:
    """Land the history, then the newest pull over it; report what the store holds afterwards."""
    path = run_folder(spark, "upsert")
    history = _history(spark, folder)
    fresh = refresh.new_snapshots(history, pages.ingest_records(_pages(spark, folder)))
    named = lambda tables: [table.withColumn("source_key", F.lit(key)) for key, table in tables.items()]
    store.land(named({key: landed.distinct_records(table) for key, table in history.items()}), path)
    pulled = store.land(named(fresh), path, overwrite).select("source_key", DATE, F.lit(True).alias("pulled"))
    return store.manifest(spark, path).join(pulled, ["source_key", DATE], "left").select(
        "source_key", DATE, "records", F.col("pulled").isNotNull().alias("from_new_pull")
    )


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into a snapshot store with restart-safe landing, then read it back."""
    path = run_folder(spark, "ingest")
    resume.resume_ingest(_pages(spark, folder), path)
    return resume.read_store(spark, path)


def shared_owner_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return owners.shared_owner_clusters(_linked(spark, folder))


# A micro-batch takes files up to this size. Bounded by a number of files, small
# files would make as many batches, each with its own fixed cost.
BATCH_BYTES = 1 << 30


def streaming_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored pages through the continuous ingest; return what it emitted."""
    run = run_folder(spark, "page-stream")
    source = _pages(spark, folder)
    stream = spark.readStream.schema(source.schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
        f"{folder.rstrip('/')}/api_pages.parque[t]"
    )
    query = page_stream.start(stream, f"{run}/store", f"{run}/checkpoint")
    query.awaitTermination()
    return page_stream.emitted_records(spark, f"{run}/store")


def ownership_event_study(spark: SparkSession, folder: str) -> DataFrame:
    return panel.ownership_event_study(_panel(spark, folder))


def measure_period_alignment(spark: SparkSession, folder: str) -> DataFrame:
    periods = audit.measure_period_parse(read_table(spark, folder, "measure_periods"))
    return panel.measure_period_alignment(_panel(spark, folder), periods)


PULL_FINAL = "2026-04-15 00:00:00"


def panel_revisions(spark: SparkSession, folder: str, as_of: str = PULL_FINAL) -> DataFrame:
    """Panel rows of the build at ``as_of`` that today's build revises."""
    day = dt.datetime.fromisoformat(as_of).date()
    # Later quality and owner dates can't reach back into the compared rows; a later bridge can.
    q, o = (table(spark, folder).where(F.col(DATE) <= day) for table in (_q, _o))
    e = _e(spark, folder)
    old = [t.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp_ntz")) for t in (q, o, e)]
    return research.panel_revisions(panel_from_history(*old), panel_from_history(q, o, e), as_of)


def ownership_effect_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return research.ownership_effect_estimate(_panel(spark, folder))


def owner_quality_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return research.owner_quality_comparison(_linked(spark, folder), _panel(spark, folder))


def agency_survival(spark: SparkSession, folder: str) -> DataFrame:
    return market.agency_survival(_panel(spark, folder))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    # Written out, the linked owners are found once for both the panel and the clusters.
    linked = saved(_linked(spark, folder).select("ccn", DATE, "owner_id", "pct", "is_financial"), "linked-owners")
    held = panel.build_panel(prepare_quality(spark, folder), linkage.prepare_ownership(linked))
    return market.market_concentration(held, owners.shared_owner_clusters(linked))


def ownership_exposure(spark: SparkSession, folder: str) -> DataFrame:
    periods = audit.measure_period_parse(read_table(spark, folder, "measure_periods"))
    return market.ownership_exposure(_panel(spark, folder), periods)


def owner_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return owners.owner_name_resolution(_o(spark, folder))


def incremental_panel_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three landed tables through panel maintenance; return the panel."""
    run = run_folder(spark, "panel-stream")
    streams = {}
    for table in panel_stream.TABLES:
        schema = read_table(spark, folder, table).schema
        streams[table] = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(
            f"{folder.rstrip('/')}/{table}.parque[t]"
        )
    panel_stream.start(streams, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return panel_stream.maintained_panel(spark, f"{run}/store")
