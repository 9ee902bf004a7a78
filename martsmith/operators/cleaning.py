"""Cleaning raw rows into the processed layer.

Each ``clean_*`` function maps a raw table to its processed form: text is
trimmed (blank becomes NULL), code columns are normalized, keyless rows are
dropped and exact repeated rows collapse to one.  Rows of one key that still
differ are all kept, since the source gives no order among versions.

The collapse is a ``dropDuplicates`` over every column, planned as a hash
aggregate with a map-side partial step, so a large group of identical copies
shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.functions.dates import text_date
from martsmith.functions.text import code, one_of, trimmed

# Valid code values of the cleaned tables.
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")
ORDER_STATUSES = ("F", "O", "P")
ORDER_PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
RETURN_FLAGS = ("A", "R", "N")
LINE_STATUSES = ("F", "O")


def _trim_text(df: DataFrame, except_cols: tuple[str, ...] = ()) -> dict:
    """Trimmed versions of every string column not listed in ``except_cols``."""
    return {
        f.name: trimmed(f.name)
        for f in df.schema.fields
        if f.dataType.simpleString() == "string" and f.name not in except_cols
    }


def _finish(df: DataFrame, replaced: dict, keys: tuple[str, ...]) -> DataFrame:
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns]
    cleaned = df.select(*cols)
    return cleaned.dropna(how="any", subset=list(keys)).dropDuplicates()


def _trim_first(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Trim ``columns`` in a projection of their own, so expressions that use
    a trimmed value several times (date parsing) trim it once."""
    return df.select(*[trimmed(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def clean_customer(raw_customer: DataFrame) -> DataFrame:
    cols = _trim_text(raw_customer)
    cols["c_mktsegment"] = one_of(F.upper(trimmed("c_mktsegment")), MARKET_SEGMENTS)
    return _finish(raw_customer, cols, ("c_custkey",))


def clean_supplier(raw_supplier: DataFrame) -> DataFrame:
    return _finish(raw_supplier, _trim_text(raw_supplier), ("s_suppkey",))


def clean_part(raw_part: DataFrame) -> DataFrame:
    cols = _trim_text(raw_part)
    cols["p_type"] = code("p_type")
    cols["p_container"] = code("p_container")
    return _finish(raw_part, cols, ("p_partkey",))


def clean_partsupp(raw_partsupp: DataFrame) -> DataFrame:
    return _finish(raw_partsupp, _trim_text(raw_partsupp), ("ps_partkey", "ps_suppkey"))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    cols = _trim_text(raw_orders)
    cols["o_orderstatus"] = one_of(F.upper(trimmed("o_orderstatus")), ORDER_STATUSES)
    cols["o_orderpriority"] = one_of(F.upper(trimmed("o_orderpriority")), ORDER_PRIORITIES)
    cols["o_orderdate"] = F.to_date("o_orderdate")
    return _finish(raw_orders, cols, ("o_orderkey",))


LINE_DATES = ("l_shipdate", "l_commitdate", "l_receiptdate")


def _lineitem_replacements() -> dict:
    """Expressions over lines whose date columns are already trimmed."""
    cols = {}
    cols["l_returnflag"] = one_of(F.upper(trimmed("l_returnflag")), RETURN_FLAGS)
    cols["l_linestatus"] = one_of(F.upper(trimmed("l_linestatus")), LINE_STATUSES)
    cols["l_shipinstruct"] = F.upper(trimmed("l_shipinstruct"))
    cols["l_shipmode"] = F.upper(trimmed("l_shipmode"))
    for day in LINE_DATES:
        cols[day] = text_date(day)
    return cols


def _lineitem_trimmed(raw_lineitem: DataFrame) -> tuple[DataFrame, dict]:
    staged = _trim_first(raw_lineitem, LINE_DATES)
    cols = _trim_text(raw_lineitem, except_cols=LINE_DATES)
    cols.update(_lineitem_replacements())
    return staged, cols


def clean_lineitem_columns(raw_lineitem: DataFrame) -> DataFrame:
    """Raw lines with every column cleaned, before keyless rows are dropped
    and repeats collapsed (streams apply those per batch)."""
    staged, cols = _lineitem_trimmed(raw_lineitem)
    return staged.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in raw_lineitem.columns])


def clean_lineitem(raw_lineitem: DataFrame) -> DataFrame:
    staged, cols = _lineitem_trimmed(raw_lineitem)
    return _finish(staged, cols, ("l_orderkey", "l_linenumber"))


def clean_table(df: DataFrame, schema: T.StructType, keys: tuple[str, ...]) -> DataFrame:
    """Generic cleaning against a declared schema.

    Each declared column is trimmed when it is text, then read as its
    declared type: text declared as a date must be a real ``yyyy-MM-dd`` day
    (optionally with a time), other mismatches use ``try_cast`` (unreadable
    values become NULL).  Rows with a NULL key are dropped and exact repeats
    collapse.  Columns not declared are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        source = stored[field.name]
        if isinstance(source, T.StringType):
            col = trimmed(col)
        if isinstance(field.dataType, T.DateType) and isinstance(source, T.StringType):
            col = text_date(col)
        elif source != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols).dropna(how="any", subset=list(keys)).dropDuplicates()


CLEANERS = {
    "customer": clean_customer,
    "supplier": clean_supplier,
    "part": clean_part,
    "partsupp": clean_partsupp,
    "orders": clean_orders,
    "lineitem": clean_lineitem,
}
