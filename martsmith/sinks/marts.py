"""Writing marts as Parquet folders and publishing them as SQL tables.

Every run writes a mart to a new folder of its own, below the mart's folder.  Once
it is complete, the mart's SQL table is pointed at it in one step.  A run that
stops before that leaves the table and its files as they were, and a rerun
repairs it.  Former versions stay for readers that still use them, until
someone removes them.

``refresh_marts`` rebuilds several marts in one batch job; one failing mart does
not stop the others.  A mart is never written to a folder that is also an input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.schemas import schema_of

from martsmith.plans import marts as reports
from martsmith.runtime import overlapping, version
from martsmith.sources.tables import RawTables


@dataclass(frozen=True)
class MartSpec:
    """A mart's published contract: folder, table, schema and file order."""

    name: str
    folder: str
    table: str
    schema: T.StructType
    sort_by: tuple[str, ...]
    build: Callable[[RawTables], DataFrame]


def _schema(ddl: str) -> T.StructType:
    return schema_of(ddl)


MARTS: dict[str, MartSpec] = {
    spec.name: spec
    for spec in (
        MartSpec(
            "lineitems",
            "lineitems_report",
            "lineitems",
            _schema(
                "l_orderkey bigint, count bigint, sum_extendprice double, "
                "mean_discount double, mean_tax double, delivery_days double, "
                "a_return_flags bigint, r_return_flags bigint, n_return_flags bigint"
            ),
            ("l_orderkey",),
            lambda raw: reports.order_lines_report(raw.lineitem),
        ),
        MartSpec(
            "orders",
            "orders_report",
            "orders",
            _schema(
                "o_month string, n_name string, o_orderpriority string, "
                "orders_count bigint, avg_order_price double, sum_order_price double, "
                "min_order_price double, max_order_price double, f_order_status bigint, "
                "o_order_status bigint, p_order_status bigint"
            ),
            ("n_name", "o_orderpriority", "o_month"),
            lambda raw: reports.monthly_orders_report(raw.orders, raw.customer, raw.nation),
        ),
        MartSpec(
            "customers",
            "customers_report",
            "customers",
            _schema(
                "r_name string, n_name string, c_mktsegment string, "
                "unique_customers_count bigint, avg_acctbal double, mean_acctbal double, "
                "min_acctbal double, max_acctbal double"
            ),
            ("r_name", "n_name", "c_mktsegment"),
            lambda raw: reports.customer_balance_report(raw.customer, raw.nation, raw.region),
        ),
        MartSpec(
            "suppliers",
            "suppliers_report",
            "suppliers",
            _schema(
                "r_name string, n_name string, unique_supplers_count bigint, "
                "avg_acctbal double, mean_acctbal double, min_acctbal double, "
                "max_acctbal double"
            ),
            (),
            lambda raw: reports.supplier_balance_report(raw.supplier, raw.nation, raw.region),
        ),
        MartSpec(
            "part",
            "parts_report",
            "part",
            _schema(
                "n_name string, p_type string, p_container string, parts_count bigint, "
                "avg_retailprice double, size bigint, mean_retailprice double, "
                "min_retailprice double, max_retailprice double, avg_supplycost double, "
                "mean_supplycost double, min_supplycost double, max_supplycost double"
            ),
            ("n_name", "p_type", "p_container"),
            lambda raw: reports.part_supply_report(raw.part, raw.partsupp, raw.supplier, raw.nation),
        ),
    )
}

DEFAULT_DATABASE = "marts"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types.

    Fails when a declared column is missing (rather than silently filling
    NULLs); extra columns are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"columns missing from the report: {missing}")
    return df.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_mart(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet to the new folder ``path``, globally sorted
    by ``sort_by`` (NULLs first) when given, so files follow key order.

    Returns the rows written, counted by an observation on the write itself
    (placed above the sort, so the sort's sampling pass is not counted).
    """
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in sort_by]) if sort_by else df
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(written.get["rows"])


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, with its folder at ``location`` when given."""
    if "-" in database:
        raise ValueError("database names may not contain hyphens")
    where = "" if location is None else " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def publish_mart(
    spark: SparkSession, table: str, path: str, schema: T.StructType, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Point ``database.table`` at the Parquet folder ``path``.

    A table that exists with these columns switches in one step; its former
    files stay.  One with other columns is dropped and created anew.
    """
    name = f"`{database}`.`{table}`"
    location = path.replace("'", "\\'")
    ensure_database(spark, database)
    if spark.catalog.tableExists(name):
        known = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
        if known == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def build_and_publish(
    spark: SparkSession,
    spec: MartSpec,
    raw: RawTables,
    out_root: str,
    database: str = DEFAULT_DATABASE,
) -> tuple[DataFrame, int]:
    """Compute one mart, write its new version, publish it; return (table, rows)."""
    path = f"{out_root.rstrip('/')}/{spec.folder}/{version()}"
    if overlapping(path, raw.root):
        raise ValueError(f"refusing to write mart {spec.name} into input folder {raw.root}")
    ensure_database(spark, database, f"{out_root.rstrip('/')}/{database}.db")
    report = conform(spec.build(raw), spec.schema)
    rows = write_mart(report, path, spec.sort_by)
    return publish_mart(spark, spec.table, path, spec.schema, database), rows


class MartRefreshError(RuntimeError):
    """Raised after a refresh in which at least one mart failed."""

    def __init__(self, failed: dict[str, BaseException], published: list[tuple[str, int]]):
        self.failed = failed
        self.published = published
        names = ", ".join(sorted(failed))
        super().__init__(f"marts failed: {names}")


def refresh_marts(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    database: str = DEFAULT_DATABASE,
    only: Sequence[str] | None = None,
    parallel: bool = True,
) -> DataFrame:
    """Rebuild the chosen marts (default all five) from raw tables.

    For each mart: compute, write a new version, and point its table at it.  Returns one row per published mart with the rows
    written.  Every chosen mart is attempted; if any failed, raises
    :class:`MartRefreshError` naming them after the others are published.

    With ``parallel`` the marts are submitted as concurrent Spark jobs from
    driver threads, so small marts fill the cores a large one leaves idle.
    """
    chosen = list(MARTS) if only is None else list(only)
    unknown = [m for m in chosen if m not in MARTS]
    if unknown:
        raise ValueError(f"unknown marts: {unknown}")
    raw = RawTables(spark, raw_root)
    if not overlapping(out_root, raw_root):
        ensure_database(spark, database, f"{out_root.rstrip('/')}/{database}.db")

    def attempt(name: str):
        try:
            _, rows = build_and_publish(spark, MARTS[name], raw, out_root, database)
            return name, rows, None
        except Exception as exc:  # keep going; report every failure at the end
            return name, None, exc

    if parallel and len(chosen) > 1:
        with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
            outcomes = list(pool.map(attempt, chosen))
    else:
        outcomes = [attempt(name) for name in chosen]
    published = [(name, rows) for name, rows, exc in outcomes if exc is None]
    failed = {name: exc for name, _, exc in outcomes if exc is not None}
    if failed:
        raise MartRefreshError(failed, published)
    return spark.createDataFrame(published, "mart string, row_count bigint")
