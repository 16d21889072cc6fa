"""Search-date features. Dates stay text split at '-', never parsed, so filler dates such as
'2013.5-09-00' keep their year 2013.5 and day 00."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date columns of the search log and the year/month columns each becomes.
DATE_PARTS = {
    "date_time": ("reserv_year", "reserv_month"),
    "srch_ci": ("check_in_year", "check_in_month"),
    "srch_co": ("check_out_year", "check_out_month"),
}


def date_part(text: Column, index: int) -> Column:
    """The ``index``-th '-'-separated part of the date before any space; NULL when missing."""
    return F.get(F.split(F.split(text, " ")[0], "-"), index)


def date_parts(df: DataFrame) -> DataFrame:
    """Replace the three date columns by year and month text columns, appended at the end."""
    parts = {}
    for src, (year, month) in DATE_PARTS.items():
        parts[year] = date_part(F.col(src), 0)
        parts[month] = date_part(F.col(src), 1)
    return df.withColumns(parts).drop(*DATE_PARTS)


def stay_intervals(df: DataFrame) -> DataFrame:
    """Approximate day counts ``365 * years + 30 * months`` from booking to check-in and check-in to check-out.

    The three year columns are dropped afterwards.
    """
    c = F.col
    return df.withColumns({
        "reserv_check_in_interval": 365 * (c("check_in_year") - c("reserv_year"))
        + 30 * (c("check_in_month") - c("reserv_month")),
        "check_in_out_interval": 365 * (c("check_out_year") - c("check_in_year"))
        + 30 * (c("check_out_month") - c("check_in_month")),
    }).drop("reserv_year", "check_in_year", "check_out_year")


def party_size(df: DataFrame) -> DataFrame:
    """``total_cnt`` = adults + children; ``avg_room_cnt`` = total per room, NULL without rooms."""
    c = F.col
    total = c("srch_adults_cnt") + c("srch_children_cnt")
    return df.withColumns({
        "total_cnt": total,
        "avg_room_cnt": F.when(c("srch_rm_cnt") != 0, total / c("srch_rm_cnt")),
    })
