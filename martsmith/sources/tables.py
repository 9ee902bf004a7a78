"""Reading the raw order and supply tables.

Every raw table is one Parquet dataset named ``<name>.parquet`` under a root
folder (a local path, ``hdfs://`` or ``s3a://`` URI).  Tables are read with the
schema stored in their Parquet footers; the declared schemas below describe
what the source system promises and are used by validation and by streaming
reads, which need a schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martsmith.schemas import schema_of

RAW_TABLES = (
    "raw_region",
    "raw_nation",
    "raw_customer",
    "raw_supplier",
    "raw_part",
    "raw_partsupp",
    "raw_orders",
    "raw_lineitem",
)


def _schema(ddl: str) -> T.StructType:
    return schema_of(ddl)


# Declared column lists of the raw tables, in file order.  Line dates arrive
# as text but are declared as dates: validation counts text that is not a
# real yyyy-MM-dd day as a bad value.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "raw_region": _schema("r_regionkey int, r_name string, r_comment string"),
    "raw_nation": _schema(
        "n_nationkey int, n_name string, n_regionkey int, n_comment string"
    ),
    "raw_customer": _schema(
        "c_custkey bigint, c_name string, c_address string, c_nationkey int, "
        "c_phone string, c_acctbal double, c_mktsegment string, c_comment string"
    ),
    "raw_supplier": _schema(
        "s_suppkey bigint, s_name string, s_address string, s_nationkey int, "
        "s_phone string, s_acctbal double, s_comment string"
    ),
    "raw_part": _schema(
        "p_partkey bigint, p_name string, p_mfgr string, p_brand string, "
        "p_type string, p_size int, p_container string, p_retailprice double, "
        "p_comment string"
    ),
    "raw_partsupp": _schema(
        "ps_partkey bigint, ps_suppkey bigint, ps_availqty int, "
        "ps_supplycost double, ps_comment string"
    ),
    "raw_orders": _schema(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
        "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string, "
        "o_clerk string, o_shippriority int, o_comment string"
    ),
    "raw_lineitem": _schema(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, "
        "l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate date, l_commitdate date, l_receiptdate date, "
        "l_shipinstruct string, l_shipmode string, l_comment string"
    ),
}

# The schema raw lineitem files are stored with: the three dates are text.
RAW_LINEITEM_FILE_SCHEMA = _schema(
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, "
    "l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate string, l_commitdate string, l_receiptdate string, "
    "l_shipinstruct string, l_shipmode string, l_comment string"
)

RAW_ORDERS_FILE_SCHEMA = DECLARED_SCHEMAS["raw_orders"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """Path pattern a file stream reads table ``name`` from: the table's
    file, or every file of the table's folder, as they arrive."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table with its stored schema.

    Nothing is selected here: Catalyst prunes the scan to the columns the
    query uses and pushes join-key ``IS NOT NULL`` filters into it.
    """
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The eight raw tables under one root, read lazily by short name.

    ``RawTables(spark, root).lineitem`` is ``raw_lineitem``.  Each access
    builds a fresh scan; no data is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        full = name if name.startswith("raw_") else f"raw_{name}"
        return read_table(self.spark, self.root, full)

    def __getattr__(self, short: str) -> DataFrame:
        if short.startswith("_") or f"raw_{short}" not in RAW_TABLES:
            raise AttributeError(short)
        return self.table(short)
