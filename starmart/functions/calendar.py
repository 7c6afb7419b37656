"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import date_key


def calendar_columns(d: Column) -> list[Column]:
    """The dim_date columns for a DateType column ``d``.

    ``week_of_year`` is the ISO 8601 week (2021-01-03 is week 53), and
    ``day_of_week`` counts Sunday as 1 and Saturday as 7. Month and day names
    are English full names; the date pattern letters are locale independent
    for the ``en`` default used by Spark.
    """
    dow = F.dayofweek(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit(None).cast("int").alias("fiscal_quarter"),
    ]
