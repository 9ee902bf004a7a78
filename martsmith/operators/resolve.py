"""One value per key from tables that deliver several versions of a key.

Cleaned orders, customers, suppliers and parts may hold several differing
rows for one key (restatements, corrections).  Reports that need a single
attribute per key take the one distinct non-NULL value among the key's rows
and treat the attribute as unknown (NULL) when there is none or when the
versions disagree.  Each resolution is one ``groupBy`` with min/max partial
aggregates, so a key with very many rows costs no more than a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.measures import single_value


def resolve(df: DataFrame, key: str | list[str], attributes: list[str]) -> DataFrame:
    """Per key, each attribute's single non-NULL value (NULL if none or several)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[single_value(a).alias(a) for a in attributes])


def resolved_orders(clean_orders: DataFrame) -> DataFrame:
    """One row per order key: customer, date, price, priority and status."""
    return resolve(
        clean_orders,
        "o_orderkey",
        ["o_custkey", "o_orderdate", "o_totalprice", "o_orderpriority", "o_orderstatus"],
    )


def resolved_customers(clean_customer: DataFrame) -> DataFrame:
    """One row per customer key: nation key and market segment."""
    return resolve(clean_customer, "c_custkey", ["c_nationkey", "c_mktsegment"])


def resolved_suppliers(clean_supplier: DataFrame) -> DataFrame:
    """One row per supplier key: nation key."""
    return resolve(clean_supplier, "s_suppkey", ["s_nationkey"])


def resolved_parts(clean_part: DataFrame) -> DataFrame:
    """One row per part key: cleaned part type."""
    return resolve(clean_part, "p_partkey", ["p_type"])


def with_nation_name(df: DataFrame, nation_key: str, nation: DataFrame, name: str = "n_name") -> DataFrame:
    """Left-join the nation name of ``nation_key`` as column ``name``."""
    nations = nation.select(
        F.col("n_nationkey").alias("_nk"), F.col("n_name").alias(name)
    )
    return df.join(nations, F.col(nation_key) == F.col("_nk"), "left").drop("_nk")
