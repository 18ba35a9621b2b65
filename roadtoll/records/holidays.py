"""Transformations for the manually maintained holiday table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.parsing import day_first_date


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per city and holiday date, with the source row count in ``entries``."""
    cities = F.array(*(F.when(_applies_to_city(city), city) for city in codes.CITIES))
    return (
        _parse_holiday_dates(holidays)
        .withColumn("city", F.explode(F.array_compact(cities)))
        .groupBy("city", "holiday_date")
        .agg(
            F.count("*").alias("entries"),
            (F.count_if("national_holiday") > 0).alias("is_national"),
        )
    )


def with_holiday_flag(
    accidents: DataFrame, holidays: DataFrame, city: str = codes.HOME_CITY
) -> DataFrame:
    """Add ``public_holiday``: 1 if the crash occurred on a public holiday in ``city``, else 0."""
    holiday_dates = (
        _parse_holiday_dates(holidays)
        .filter(_applies_to_city(city))
        .select(
            F.col("holiday_date").alias("accident_date"),
            F.lit(1).alias("public_holiday"),
        )
        .distinct()
    )
    # Safe to broadcast at any input size: four-digit years allow under four million distinct dates.
    flagged = accidents.join(F.broadcast(holiday_dates), "accident_date", "left")
    return flagged.select(*accidents.columns, "public_holiday").fillna(
        0, ["public_holiday"]
    )


def _parse_holiday_dates(holidays: DataFrame) -> DataFrame:
    parsed = holidays.withColumn("holiday_date", day_first_date(F.col("holiday_date")))
    return parsed.filter(F.isnotnull("holiday_date"))


def _applies_to_city(city: str) -> Column:
    return F.col("national_holiday") | (F.col(city) == 1)
