"""Column-level helpers built from Spark's own expressions (no Python UDFs)."""

from feira.functions.dates import (
    days_between, hours_between, month_label_range, month_start, ntz, year_range, year_start,
)
from feira.functions.measures import money, percent_label, volume
from feira.functions.text import fold_accents, normalise_text, split_words

__all__ = [
    "days_between", "hours_between", "month_label_range", "month_start", "ntz", "year_range", "year_start",
    "money", "percent_label", "volume", "fold_accents", "normalise_text", "split_words",
]
