"""Sinks: Parquet mart folders and the SQL tables published over them."""

from martsmith.sinks.marts import (
    DEFAULT_DATABASE,
    MARTS,
    MartRefreshError,
    MartSpec,
    build_and_publish,
    conform,
    publish_mart,
    refresh_marts,
    write_mart,
)

__all__ = [
    "DEFAULT_DATABASE",
    "MARTS",
    "MartRefreshError",
    "MartSpec",
    "build_and_publish",
    "conform",
    "publish_mart",
    "refresh_marts",
    "write_mart",
]
