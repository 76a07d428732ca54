"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(date_col: Column) -> list[Column]:
    """Year, month, day, English month and day names, weekday (Sunday = 1),
    weekend flag as 0/1 and quarter, in the calendar dimension's order."""
    dow = F.dayofweek(date_col)
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day_of_month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        dow.alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
        F.quarter(date_col).alias("quarter_of_year"),
    ]
