"""Runnable jobs: each takes a session and the raw tables' root folder.

These are the entry points a scheduler or ``spark-submit`` wrapper calls.
They read the raw tables, run one plan, and return the resulting DataFrame.
Jobs whose purpose includes writing (marts, cleaned tables, loads, streams)
also write.  Given no root, marts go to a lasting folder in the SQL warehouse,
everything else to a new run folder on the session's shared storage (see
:mod:`martsmith.runtime`).

Reports clean the raw tables they read.  Given ``processed_root``, the output
root of the ``clean_*`` jobs, they read the cleaned tables from there instead,
which saves removing repeats over all columns in every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.operators import cleaning as _cleaning
from martsmith.operators import joins
from martsmith.plans import customers as _customers
from martsmith.plans import quality as _quality
from martsmith.plans import revenue as _revenue
from martsmith.plans import sketches as _sketches
from martsmith.plans import supply as _supply
from martsmith.runtime import default_root, overlapping, run_folder
from martsmith.sinks import marts as sink
from martsmith.sources.tables import RAW_LINEITEM_FILE_SCHEMA, RAW_TABLES, RawTables, stream_source
from martsmith.streaming import events as _events
from martsmith.streaming import ingest as _ingest
from martsmith.streaming import marts as _smarts

# ---------------------------------------------------------------- marts


def _mart_job(spark: SparkSession, raw_root: str, name: str, out_root: str | None, database: str) -> DataFrame:
    out_root = out_root or default_root(spark) + "/marts"
    table, _ = sink.build_and_publish(spark, sink.MARTS[name], RawTables(spark, raw_root), out_root, database)
    return table


def order_lines_report(spark: SparkSession, raw_root: str, out_root: str | None = None,
                       database: str = sink.DEFAULT_DATABASE) -> DataFrame:
    """Build, write and publish the per-order lines mart (table ``lineitems``)."""
    return _mart_job(spark, raw_root, "lineitems", out_root, database)


def monthly_orders_report(spark: SparkSession, raw_root: str, out_root: str | None = None,
                          database: str = sink.DEFAULT_DATABASE) -> DataFrame:
    """Build, write and publish the monthly orders mart (table ``orders``)."""
    return _mart_job(spark, raw_root, "orders", out_root, database)


def customer_balance_report(spark: SparkSession, raw_root: str, out_root: str | None = None,
                            database: str = sink.DEFAULT_DATABASE) -> DataFrame:
    """Build, write and publish the customer balance mart (table ``customers``)."""
    return _mart_job(spark, raw_root, "customers", out_root, database)


def supplier_balance_report(spark: SparkSession, raw_root: str, out_root: str | None = None,
                            database: str = sink.DEFAULT_DATABASE) -> DataFrame:
    """Build, write and publish the supplier balance mart (table ``suppliers``)."""
    return _mart_job(spark, raw_root, "suppliers", out_root, database)


def part_supply_report(spark: SparkSession, raw_root: str, out_root: str | None = None,
                       database: str = sink.DEFAULT_DATABASE) -> DataFrame:
    """Build, write and publish the part supply mart (table ``part``)."""
    return _mart_job(spark, raw_root, "part", out_root, database)


def refresh_marts(spark: SparkSession, raw_root: str, out_root: str | None = None,
                  database: str = sink.DEFAULT_DATABASE, only=None) -> DataFrame:
    """Rebuild, write and publish the chosen marts; one row per published mart."""
    out_root = out_root or default_root(spark) + "/marts"
    return sink.refresh_marts(spark, raw_root, out_root, database, only)


# ---------------------------------------------------------------- joins


def orders_customer_nation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw order with its customer's nation key and name (left joins)."""
    raw = RawTables(spark, raw_root)
    return joins.with_customer_nation(raw.orders, raw.customer, raw.nation).select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
        "o_orderpriority", "c_nationkey", "n_name",
    )


def part_offers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every supply offer with its part, supplier and supplier nation."""
    raw = RawTables(spark, raw_root)
    return joins.part_offers(raw.part, raw.partsupp, raw.supplier, raw.nation)


def customer_geography(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers with nation and region names; unknown geography drops."""
    raw = RawTables(spark, raw_root)
    return joins.with_geography(raw.customer, "c_nationkey", raw.nation, raw.region).select(
        "c_custkey", "c_mktsegment", "c_acctbal", "n_name", "r_name"
    )


def supplier_geography(spark: SparkSession, raw_root: str) -> DataFrame:
    """Suppliers with nation and region names; unknown geography drops."""
    raw = RawTables(spark, raw_root)
    return joins.with_geography(raw.supplier, "s_nationkey", raw.nation, raw.region).select(
        "s_suppkey", "s_acctbal", "n_name", "r_name"
    )


# ---------------------------------------------------------------- cleaning


def write_processed(df: DataFrame, out_root: str, entity: str) -> DataFrame:
    """Replace the processed folder of ``entity`` under ``out_root`` and read it back."""
    path = f"{out_root.rstrip('/')}/processed/{entity}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _clean_job(spark: SparkSession, raw_root: str, entity: str, out_root: str | None) -> DataFrame:
    out_root = out_root or run_folder(spark, "processed")
    if overlapping(f"{out_root.rstrip('/')}/processed", raw_root):
        raise ValueError(f"refusing to write {entity} into input folder {raw_root}")
    cleaned = _cleaning.CLEANERS[entity](RawTables(spark, raw_root).table(entity))
    return write_processed(cleaned, out_root, entity)


def clean_customer(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw customers into the processed customer folder."""
    return _clean_job(spark, raw_root, "customer", out_root)


def clean_supplier(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw suppliers into the processed supplier folder."""
    return _clean_job(spark, raw_root, "supplier", out_root)


def clean_part(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw parts into the processed part folder."""
    return _clean_job(spark, raw_root, "part", out_root)


def clean_partsupp(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw supply offers into the processed partsupp folder."""
    return _clean_job(spark, raw_root, "partsupp", out_root)


def clean_orders(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw orders into the processed orders folder."""
    return _clean_job(spark, raw_root, "orders", out_root)


def clean_lineitem(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Clean raw order lines into the processed lineitem folder."""
    return _clean_job(spark, raw_root, "lineitem", out_root)


# ---------------------------------------------------------------- quality


def _all_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, raw_root)
    return {name: raw.table(name) for name in RAW_TABLES}


class MissingColumnsError(RuntimeError):
    """A raw table lacks a declared column."""


def validate_raw_tables(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Validate every raw table against its declared schema.

    Writes the result as a Parquet table and returns it; raises
    :class:`MissingColumnsError` after writing when a declared column is
    missing from a table.
    """
    out_root = out_root or run_folder(spark, "validation")
    path = f"{out_root.rstrip('/')}/raw_validation"
    _quality.validate_raw_tables(_all_raw(spark, raw_root)).write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    missing = _quality.missing_declared_columns(result).select("table_name", "column_name").collect()
    if missing:
        raise MissingColumnsError(f"declared columns missing: {[tuple(r) for r in missing]}")
    return result


def orphan_key_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows and keys of each foreign-key relation that match no parent."""
    return _quality.orphan_key_audit(_all_raw(spark, raw_root))


def duplicate_key_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Repeated rows, repeated keys and conflicting keys per raw table."""
    return _quality.duplicate_key_audit(_all_raw(spark, raw_root))


def orders_without_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order keys with no line at all, with their raw row count and earliest order date."""
    raw = RawTables(spark, raw_root)
    return _quality.orders_without_lines(raw.orders, raw.lineitem)


def customers_without_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer keys that never placed an order, with their row count and nation key."""
    raw = RawTables(spark, raw_root)
    return _quality.customers_without_orders(raw.customer, raw.orders)


def parts_without_offers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Part keys that no supply offer covers (they cannot reach the part mart)."""
    raw = RawTables(spark, raw_root)
    return _quality.parts_without_offers(raw.part, raw.partsupp)


def order_total_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stated order totals against totals recomputed from the distinct lines."""
    raw = RawTables(spark, raw_root)
    return _quality.order_total_reconciliation(raw.orders, raw.lineitem)


def order_status_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stated order status against the status the line statuses imply (F, O or P)."""
    raw = RawTables(spark, raw_root)
    return _quality.order_status_consistency(raw.orders, raw.lineitem)


def shipping_date_anomalies(spark: SparkSession, raw_root: str) -> DataFrame:
    """Counts of lines with missing, impossible or suspicious dates, one row per anomaly."""
    raw = RawTables(spark, raw_root)
    return _quality.shipping_date_anomalies(raw.lineitem, raw.orders)


def restated_line_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order lines delivered in more than one version, with their quantity and price spread."""
    return _quality.restated_line_audit(RawTables(spark, raw_root).lineitem)


def customer_correction_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers delivered in more than one version, with balance range and segments."""
    return _quality.customer_correction_audit(RawTables(spark, raw_root).customer)


# ---------------------------------------------------------------- analytics


class _Clean:
    """Cleaned tables: read from the processed layer, or cleaned from the raw ones as a job uses them."""

    def __init__(self, spark: SparkSession, raw_root: str, processed_root: str | None = None):
        self.raw = RawTables(spark, raw_root)
        self.processed = processed_root and f"{processed_root.rstrip('/')}/processed"

    def __getattr__(self, entity: str) -> DataFrame:
        if entity not in _cleaning.CLEANERS:
            raise AttributeError(entity)
        if self.processed:
            return self.raw.spark.read.parquet(f"{self.processed}/{entity}")
        return _cleaning.CLEANERS[entity](self.raw.table(entity))


def order_net_revenue(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per order: lines, gross value, net revenue and charged amount of cleaned lines."""
    return _revenue.order_net_revenue(_Clean(spark, raw_root, processed_root).lineitem)


def pricing_summary_by_flag_status(spark: SparkSession, raw_root: str, cutoff: str = "1998-09-02", processed_root: str | None = None) -> DataFrame:
    """Quantities, prices, discounts and charges per return flag and line status."""
    return _revenue.pricing_summary_by_flag_status(_Clean(spark, raw_root, processed_root).lineitem, cutoff)


def monthly_shipments_by_mode(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per ship month and mode: lines, quantity, delivery days and late lines."""
    return _revenue.monthly_shipments_by_mode(_Clean(spark, raw_root, processed_root).lineitem)


def nation_yearly_revenue(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Net revenue, lines and orders per customer nation and order year."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.nation_yearly_revenue(c.lineitem, c.orders, c.customer, c.raw.nation)


def running_monthly_revenue(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per customer nation: monthly net revenue and its running total."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.running_monthly_revenue(c.lineitem, c.orders, c.customer, c.raw.nation)


def yearly_region_growth(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per customer region: yearly net revenue and growth on the year before."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.yearly_region_growth(c.lineitem, c.orders, c.customer, c.raw.nation, c.raw.region)


def supplier_monthly_revenue(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per supplier and ship month: lines and net revenue."""
    return _revenue.supplier_monthly_revenue(_Clean(spark, raw_root, processed_root).lineitem)


def nation_trade_matrix(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Net revenue from each supplier nation to each customer nation per order year."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.nation_trade_matrix(c.lineitem, c.orders, c.customer, c.supplier, c.raw.nation)


def promo_revenue_share(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per ship month: total and promotional net revenue and the promotional share."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.promo_revenue_share(c.lineitem, c.part)


def discount_cost_by_month(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per ship month and discount rate: lines, revenue given away and gross value."""
    return _revenue.discount_cost_by_month(_Clean(spark, raw_root, processed_root).lineitem)


def return_rate_by_part_type(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per part type: received lines, returned lines and the return rate."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.return_rate_by_part_type(c.lineitem, c.part)


def late_delivery_by_supplier(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per supplier: lines with commit and receipt dates, late lines and days late."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.late_delivery_by_supplier(c.lineitem, c.supplier, c.raw.nation)


def ship_mode_late_priority(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per ship mode and receipt year: late lines of urgent/high orders and of others."""
    c = _Clean(spark, raw_root, processed_root)
    return _revenue.ship_mode_late_priority(c.lineitem, c.orders)


def top_parts_by_revenue(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """The twenty parts with the highest net revenue."""
    return _revenue.top_parts_by_revenue(_Clean(spark, raw_root, processed_root).lineitem)


def customer_order_history(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per customer: orders, first and last order date, total and average value."""
    return _customers.customer_order_history(_Clean(spark, raw_root, processed_root).orders)


def customer_rfm_scores(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 of every ordering customer."""
    return _customers.customer_rfm_scores(_Clean(spark, raw_root, processed_root).orders)


def customer_order_gaps(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """For every order: the same customer's previous order and the days since it."""
    return _customers.customer_order_gaps(_Clean(spark, raw_root, processed_root).orders)


def top_customers_by_nation(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """The ten customers with the highest total order value in each nation."""
    c = _Clean(spark, raw_root, processed_root)
    return _customers.top_customers_by_nation(c.orders, c.customer, c.raw.nation)


def balance_deciles_by_segment(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Exact account-balance deciles of customers per market segment."""
    return _customers.balance_deciles_by_segment(_Clean(spark, raw_root, processed_root).customer)


def order_priority_monthly_share(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per order month: orders and their share at each priority."""
    return _customers.order_priority_monthly_share(_Clean(spark, raw_root, processed_root).orders)


def segment_priority_cube(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Orders and value for every segment and priority combination and subtotal."""
    c = _Clean(spark, raw_root, processed_root)
    return _customers.segment_priority_cube(c.orders, c.customer)


def monthly_orders_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """The monthly orders mart with month-nation, month and grand subtotals."""
    raw = RawTables(spark, raw_root)
    return _customers.monthly_orders_rollup(raw.orders, raw.customer, raw.nation)


def supplier_rank_in_nation(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Dense rank of suppliers by account balance within their nation."""
    c = _Clean(spark, raw_root, processed_root)
    return _customers.supplier_rank_in_nation(c.supplier, c.raw.nation)


def cheapest_supplier_per_part(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """For each part, the suppliers offering it at the lowest supply cost."""
    return _supply.cheapest_supplier_per_part(_Clean(spark, raw_root, processed_root).partsupp)


def part_margin_by_type(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per part type: offers, average retail price, supply cost and margin."""
    c = _Clean(spark, raw_root, processed_root)
    return _supply.part_margin_by_type(c.partsupp, c.part)


def supplier_stock_value(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Per supplier: offers, distinct parts and stock value at supply cost."""
    return _supply.supplier_stock_value(_Clean(spark, raw_root, processed_root).partsupp)


def important_stock_parts(spark: SparkSession, raw_root: str, fraction: float = 0.001, processed_root: str | None = None) -> DataFrame:
    """Per supplier nation, parts holding more than ``fraction`` of its stock value."""
    c = _Clean(spark, raw_root, processed_root)
    return _supply.important_stock_parts(c.partsupp, c.supplier, c.raw.nation, fraction)


def supply_network_components(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Connected supplier networks: suppliers linked through common parts."""
    return _supply.supply_network_components(_Clean(spark, raw_root, processed_root).partsupp)


def order_size_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Histogram of orders by number of distinct line numbers, empty orders included."""
    raw = RawTables(spark, raw_root)
    return _supply.order_size_distribution(raw.orders, raw.lineitem)


def frequent_part_pairs(spark: SparkSession, raw_root: str, min_orders: int = 3, processed_root: str | None = None) -> DataFrame:
    """Pairs of parts bought together in at least ``min_orders`` orders."""
    return _supply.frequent_part_pairs(_Clean(spark, raw_root, processed_root).lineitem, min_orders)


def approx_distinct_customers_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per order month: exact order rows and estimated distinct customers."""
    return _sketches.approx_distinct_customers_by_month(RawTables(spark, raw_root).orders)


def approx_order_price_quantiles(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Approximate quartiles and upper percentiles of order price per priority."""
    return _sketches.approx_order_price_quantiles(_Clean(spark, raw_root, processed_root).orders)


def heavy_hitter_suppliers(spark: SparkSession, raw_root: str, share: float = 0.01) -> DataFrame:
    """Suppliers shipping at least ``share`` of all order lines."""
    return _sketches.heavy_hitter_suppliers(RawTables(spark, raw_root).lineitem, share)


def sampled_revenue_estimate(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Yearly net revenue estimated from a one percent sample of lines."""
    return _sketches.sampled_revenue_estimate(_Clean(spark, raw_root, processed_root).lineitem)


def approx_distinct_parts_per_supplier(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per supplier: exact line count and estimated distinct parts shipped."""
    return _sketches.approx_distinct_parts_per_supplier(RawTables(spark, raw_root).lineitem)


# ---------------------------------------------------------------- streams


def streaming_lineitem_ingest(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Stream raw line files into the processed table (cleaned, no repeats,
    keyless rows quarantined); restartable on the same ``work_root``."""
    work = work_root or run_folder(spark, "lineitem_ingest")
    _ingest.ingest_lineitem_files(
        spark, stream_source(raw_root, "raw_lineitem"), f"{work}/processed", f"{work}/quarantine",
        f"{work}/checkpoint", ledger_path=f"{work}/loaded_files",
    )
    return _ingest.read_processed_lineitem(spark, f"{work}/processed")


def streaming_order_lines_report(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Keep the per-order lines mart current from the line stream."""
    work = work_root or run_folder(spark, "order_lines_stream")
    _smarts.stream_order_lines_report(spark, stream_source(raw_root, "raw_lineitem"), f"{work}/mart", f"{work}/checkpoint")
    return _smarts.read_order_lines_mart(spark, f"{work}/mart")


def streaming_monthly_orders(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Keep the monthly orders mart current from the order stream."""
    work = work_root or run_folder(spark, "monthly_orders_stream")
    raw = RawTables(spark, raw_root)
    _smarts.stream_monthly_orders(
        spark, stream_source(raw_root, "raw_orders"), raw.customer, raw.nation, f"{work}/mart", f"{work}/checkpoint"
    )
    return _smarts.read_monthly_orders_mart(spark, f"{work}/mart")


def streaming_daily_ship_volume(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Daily shipped lines and quantity, each day appended once when closed;
    days still open at the end of the input are appended last."""
    work = work_root or run_folder(spark, "daily_ship_volume")
    _events.stream_daily_ship_volume(spark, stream_source(raw_root, "raw_lineitem"), f"{work}/days", f"{work}/checkpoint")
    _events.close_open_days(spark, f"{work}/days", f"{work}/checkpoint")
    return _events.read_daily_ship_volume(spark, f"{work}/days")


def streaming_late_line_quarantine(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Shipped lines of the nightly feed that arrived after their ship day's window had closed."""
    work = work_root or run_folder(spark, "late_lines")
    schema = spark.read.parquet(f"{raw_root}/raw_lineitem_feed.parquet").schema
    _events.stream_late_line_quarantine(spark, stream_source(raw_root, "raw_lineitem_feed"), schema, f"{work}/lines", f"{work}/checkpoint")
    return spark.read.schema(schema.add("late", "boolean")).parquet(f"{work}/lines").where("late").drop("late")


def customer_order_sessions(spark: SparkSession, raw_root: str, work_root: str | None = None) -> DataFrame:
    """Customers' buying sessions maintained from the order stream."""
    from martsmith.streaming import sessions as _sessions

    work = work_root or run_folder(spark, "order_sessions")
    _sessions.stream_customer_sessions(spark, stream_source(raw_root, "raw_orders"), work)
    return _sessions.read_sessions(spark, work)


# ---------------------------------------------------------------- loads


def load_staging_and_core(
    spark: SparkSession,
    raw_root: str,
    staging_db: str = "staging",
    core_db: str = "core",
    location_root: str | None = None,
) -> DataFrame:
    """Full reload of staging and core tables for all eight entities."""
    from martsmith.loads.staging import load_staging_and_core as reload

    location_root = location_root or run_folder(spark, "warehouse")
    return reload(spark, raw_root, staging_db, core_db, location_root)


# ---------------------------------------------------------------- models


def customer_spend_clusters(spark: SparkSession, raw_root: str, processed_root: str | None = None) -> DataFrame:
    """Four spending clusters of ordering customers."""
    from martsmith.plans.models import customer_spend_clusters as clusters

    return clusters(_Clean(spark, raw_root, processed_root).orders)


def return_risk_model(spark: SparkSession, raw_root: str, model_path: str | None = None, processed_root: str | None = None) -> DataFrame:
    """Fit, save and evaluate the line return-risk model."""
    from martsmith.plans.models import return_risk_model as fit

    c = _Clean(spark, raw_root, processed_root)
    return fit(c.lineitem, c.part, model_path or run_folder(spark, "models") + "/return_risk")


def late_delivery_model(spark: SparkSession, raw_root: str, model_path: str | None = None, processed_root: str | None = None) -> DataFrame:
    """Fit, save and evaluate the late-delivery model."""
    from martsmith.plans.models import late_delivery_model as fit

    c = _Clean(spark, raw_root, processed_root)
    return fit(c.lineitem, c.orders, model_path or run_folder(spark, "models") + "/late_delivery")


def monthly_revenue_forecast(spark: SparkSession, raw_root: str, horizon: int = 3, processed_root: str | None = None) -> DataFrame:
    """Per customer nation, net revenue forecast for the next months."""
    from martsmith.plans.models import monthly_revenue_forecast as forecast
    from martsmith.plans.models import nation_monthly_revenue

    c = _Clean(spark, raw_root, processed_root)
    last_day = c.orders.agg(F.max("o_orderdate").cast("date")).first()[0]
    return forecast(nation_monthly_revenue(c.lineitem, c.orders, c.customer, c.raw.nation), last_day, horizon)


def customer_history_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dated versions of every account, from the nightly feed of customer changes."""
    from martsmith.loads.history import versions_from_changes

    feed = spark.read.parquet(f"{raw_root}/raw_customer_feed.parquet")
    return versions_from_changes(feed, "cf_custkey", "cf_changeid", "cf_arrived")
