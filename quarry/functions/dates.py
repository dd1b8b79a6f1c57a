"""Date and time expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_timestamp(col: Column, formats: Sequence[str]) -> Column:
    """Lenient parse: the first format that fits wins; unparseable text is NULL."""
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats])


def parse_us_date(col: Column) -> Column:
    """Month/day/year text, with or without zero padding; NULL when it does not parse."""
    return F.try_to_date(F.trim(col), "M/d/yyyy")


def age_years(birth: Column, as_of: Column) -> Column:
    """Completed years: the year difference, less one before the birthday's month-day."""
    years = F.year(as_of) - F.year(birth)
    before = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def iso_date_prefix(text: Column) -> Column:
    """The date in the first 10 characters (yyyy-MM-dd); NULL when not a real date."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def utc_time(moment: dt.datetime) -> Column:
    """A timestamp literal; a ``moment`` without a zone is UTC whatever the machine's zone."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
