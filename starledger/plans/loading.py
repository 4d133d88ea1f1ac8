"""Warehouse loads: the daily run, single-table loads and a full rebuild.

Each job reads the landed feed and loads it into a warehouse root.  When no
``warehouse_dir`` is given, the warehouse stored in ``data_dir`` is read in place
and new rows go to a fresh folder under the session's checkpoint folder, so the
stored tables are never modified and the job shows exactly what a load would insert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import cancellations, customers, loading, reconciliation, rfm, star, validation
from starledger.schemas import DIMENSIONS, TABLE_KEYS, WAREHOUSE_TABLES
from starledger.session import new_run_folder, prepare_session
from starledger.sources.monthly_facts import MonthlyFacts
from starledger.sources.tables import read_feed, read_table
from starledger.sources.warehouse import LoadLog, WarehouseStore


@dataclass
class LoadResult:
    """Rows one load run inserted, per table, read back from its load log."""

    inserted: dict[str, DataFrame]
    counts: dict[str, int]

    def counts_frame(self, spark: SparkSession, column: str = "rows_inserted") -> DataFrame:
        rows = [(t, int(self.counts.get(t, 0))) for t in WAREHOUSE_TABLES]
        return spark.createDataFrame(rows, f"table_name string, {column} bigint")


def load_dimension(
    store: WarehouseStore, log: LoadLog, builds: loading.FeedBuilds, table: str
) -> DataFrame:
    """Insert the feed's accepted rows whose key ``table`` lacks; return them."""
    candidates = builds.accepted(table)
    return log.insert(table, loading.new_dimension_rows(candidates, store.table(table), table))


def load_facts(
    store: WarehouseStore, log: LoadLog, builds: loading.FeedBuilds, mode: str = "new_only"
) -> DataFrame:
    """Insert the feed's fact rows, checked against the stored dimensions and
    numbered after the stored keys; return them.  Every sale that cannot become a
    fact goes to the side table ``quarantine_facts`` with its reasons."""
    missing = builds.missing_keys({t: store.table(t) for t in DIMENSIONS})
    log.quarantine("quarantine_facts", builds.fact_rejects(missing))
    candidates = loading.fact_load_candidates(builds, missing)
    stored = store.table("fact_invoices")
    return log.insert(
        "fact_invoices", loading.new_fact_rows(candidates, stored, mode, builds.minute_keys())
    )


def run_daily_load(store: WarehouseStore, feed: DataFrame, mode: str = "new_only") -> LoadResult:
    """Quarantine, then dimensions, then facts checked against the loaded
    dimensions.  A rerun on the same feed inserts nothing, and a rerun after
    a failure between the steps inserts nothing twice."""
    store.create()
    log = store.new_load_log()
    builds = loading.FeedBuilds(feed)
    try:
        log.quarantine("quarantine_lines", validation.line_rejects(feed))
        log.quarantine("quarantine_rows", builds.width_rejects())
        inserted = {t: load_dimension(store, log, builds, t) for t in DIMENSIONS}
        inserted["fact_invoices"] = load_facts(store, log, builds, mode)
    finally:
        builds.release()
    log.report()
    return LoadResult(inserted, log.counts)


def _store(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> WarehouseStore:
    prepare_session(spark)
    if warehouse_dir is not None:
        return WarehouseStore(spark, warehouse_dir).create()
    return WarehouseStore(spark, new_run_folder(spark, "warehouse"), base=data_dir).create()


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The daily run over the whole feed: rows inserted per table."""
    store = _store(spark, data_dir, warehouse_dir)
    result = run_daily_load(store, read_feed(spark, data_dir))
    return result.counts_frame(spark)


def _dimension_job(spark, data_dir, warehouse_dir, table) -> DataFrame:
    store = _store(spark, data_dir, warehouse_dir)
    log = store.new_load_log()
    builds = loading.FeedBuilds(read_feed(spark, data_dir))
    try:
        log.quarantine("quarantine_rows", builds.width_rejects([table]))
        inserted = load_dimension(store, log, builds, table)
    finally:
        builds.release()
    log.report()
    return inserted


def customer_dimension_load(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Insert today's new customers into dim_customer; return the inserted rows."""
    return _dimension_job(spark, data_dir, warehouse_dir, "dim_customer")


def date_dimension_load(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Insert today's new minutes into dim_date; return the inserted rows."""
    return _dimension_job(spark, data_dir, warehouse_dir, "dim_date")


def product_dimension_load(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Insert today's new products into dim_product; return the inserted rows."""
    return _dimension_job(spark, data_dir, warehouse_dir, "dim_product")


def _fact_job(spark, data_dir, warehouse_dir, mode) -> DataFrame:
    """Facts refer to dimension rows, so today's dimension rows load first."""
    store = _store(spark, data_dir, warehouse_dir)
    return run_daily_load(store, read_feed(spark, data_dir), mode).inserted["fact_invoices"]


def fact_load_new_only(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append today's facts whose grain is not stored yet; return them."""
    return _fact_job(spark, data_dir, warehouse_dir, "new_only")


def fact_load_append(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Legacy load: append every candidate fact, even if already stored."""
    return _fact_job(spark, data_dir, warehouse_dir, "append")


def _known_keys(store: WarehouseStore, builds: loading.FeedBuilds) -> dict[str, DataFrame]:
    """Keys that each dimension holds or would take from the feed."""
    return {
        t: store.table(t).select(TABLE_KEYS[t]).unionByName(builds.accepted(t).select(TABLE_KEYS[t]))
        for t in DIMENSIONS
    }


def fact_load_rejects(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Why today's load drops sales: one row per sale and reason, also kept in the
    side table ``quarantine_facts``.  A key counts as known if its dimension holds it
    or would take it from today's feed."""
    store = _store(spark, data_dir, warehouse_dir)
    builds = loading.FeedBuilds(read_feed(spark, data_dir))
    try:
        rejects = builds.fact_rejects(builds.missing_keys(_known_keys(store, builds)))
        return store.new_load_log().quarantine("quarantine_facts", rejects)
    finally:
        builds.release()


def feed_reconciliation(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Lines, units and amount of each delivered file by what today's load does with them.
    Nothing is loaded."""
    store = _store(spark, data_dir, warehouse_dir)
    feed = read_feed(spark, data_dir)
    builds = loading.FeedBuilds(feed)
    try:
        rejects = builds.fact_rejects(builds.missing_keys(_known_keys(store, builds)))
        fates = reconciliation.sale_fates(builds.consolidated, rejects, store.table("fact_invoices"))
        counts = reconciliation.line_fates(feed, fates)
        return store.new_load_log().quarantine("reconciled_lines", counts)
    finally:
        builds.release()


def monthly_fact_store(spark, data_dir: str, facts_dir: str | None = None) -> DataFrame:
    """Load today's new facts into a fact table laid out by month; return the whole table.

    An empty table first takes over the stored facts.  New are the facts whose grain the
    table lacks, so a repeated load adds nothing."""
    store = _store(spark, data_dir, None)
    facts = MonthlyFacts(spark, facts_dir or new_run_folder(spark, "monthly-facts"))
    if not facts.pieces():
        facts.add(store.table("fact_invoices"))
    builds = loading.FeedBuilds(read_feed(spark, data_dir))
    try:
        candidates = loading.fact_load_candidates(builds, builds.missing_keys(_known_keys(store, builds)))
        facts.add(loading.new_fact_rows(candidates, facts.read(), minute_keys=builds.minute_keys()))
    finally:
        builds.release()
    return facts.read()


def cancellation_matching(spark, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The latest sale that each cancelled line of the feed can reverse, among the
    stored facts and those that today's load adds."""
    store = _store(spark, data_dir, warehouse_dir)
    feed = read_feed(spark, data_dir)
    run_daily_load(store, feed)
    return cancellations.cancellation_matching(feed, store.table("fact_invoices"))


def invoice_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows built from the feed, keyed after the largest stored key."""
    prepare_session(spark)
    facts = star.build_fact_invoices(read_feed(spark, data_dir))
    stored = read_table(spark, data_dir, "fact_invoices")
    return loading.assign_invoice_keys(facts, loading.largest_key(stored))


def rebuild_warehouse(spark: SparkSession, feed: DataFrame, warehouse_dir: str) -> LoadResult:
    """Load the feed into an empty warehouse: keys 1..n, unique dimension keys,
    no orphan facts.  A warehouse that holds rows is refused."""
    store = WarehouseStore(spark, warehouse_dir).create()
    filled = [name for name, rows in store.read().tables().items() if not rows.isEmpty()]
    if filled:
        raise ValueError(f"{warehouse_dir} is not empty: {', '.join(filled)}")
    return run_daily_load(store, feed)


def warehouse_full_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the four tables from the feed into an empty warehouse: rows each table then has."""
    prepare_session(spark)
    target = warehouse_dir or new_run_folder(spark, "rebuild")
    result = rebuild_warehouse(spark, read_feed(spark, data_dir), target)
    return result.counts_frame(spark, "rows_written")


def _rebuilt(spark: SparkSession, data_dir: str):
    prepare_session(spark)
    target = new_run_folder(spark, "rebuild")
    rebuild_warehouse(spark, read_feed(spark, data_dir), target)
    return WarehouseStore(spark, target).read()


def raw_to_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the feed alone and segment every customer."""
    return rfm.rfm_segments(rfm.rfm_scores(_rebuilt(spark, data_dir)))


def raw_to_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the feed alone and publish the customer report."""
    report = customers.customer_report(_rebuilt(spark, data_dir))
    return customers.publish_report_view(report)
