"""The inclusive day window that ad extracts are limited to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_DAYS = 365


def resolve_window(
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    today: dt.date | None = None,
) -> tuple[dt.date, dt.date]:
    """Inclusive (start, end); end defaults to yesterday (UTC), start to end minus 364 days."""
    if end is None:
        today = today or dt.datetime.now(dt.timezone.utc).date()
        end_day = today - dt.timedelta(days=1)
    else:
        end_day = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    if start is None:
        start_day = end_day - dt.timedelta(days=DEFAULT_WINDOW_DAYS - 1)
    else:
        start_day = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    return start_day, end_day


def date_window(
    df: DataFrame,
    date_col: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Rows whose day lies in the inclusive window.

    An ISO text column is compared as text, which orders like the dates it spells and
    lets the bounds reach a Parquet scan as pushed filters.
    """
    start_day, end_day = resolve_window(start, end)
    field = df.schema[date_col].dataType.simpleString()
    if field == "string":
        lo, hi = F.lit(start_day.isoformat()), F.lit(end_day.isoformat())
    else:
        lo, hi = F.lit(start_day), F.lit(end_day)
    return df.where(F.col(date_col).between(lo, hi))
