"""Small column helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
