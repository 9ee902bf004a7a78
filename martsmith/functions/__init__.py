"""Column builders: dates, text cleaning and aggregate measures."""

from martsmith.functions.dates import (
    DATE_TEXT_PATTERN,
    as_date,
    calendar_day,
    day_diff,
    month_label,
    text_date,
    year_of,
)
from martsmith.functions.measures import (
    approx_median,
    average,
    category_counts,
    charged_price,
    count_where,
    decimal_mean,
    decimal_of,
    decimal_total,
    lower_median,
    measure_profile,
    net_price,
    single_value,
    total,
)
from martsmith.functions.text import code, one_of, trimmed

__all__ = [
    "DATE_TEXT_PATTERN",
    "approx_median",
    "as_date",
    "average",
    "calendar_day",
    "category_counts",
    "charged_price",
    "code",
    "count_where",
    "day_diff",
    "decimal_mean",
    "decimal_of",
    "decimal_total",
    "lower_median",
    "measure_profile",
    "month_label",
    "net_price",
    "one_of",
    "single_value",
    "text_date",
    "total",
    "trimmed",
    "year_of",
]
