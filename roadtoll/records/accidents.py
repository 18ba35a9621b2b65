"""Cleaning and hour-of-week aggregation for the accident table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions import crash
from roadtoll.functions.numeric import sum_or_zero
from roadtoll.records.holidays import with_holiday_flag

ACCIDENT_KEY = ("accident_no",)

# Scale factor for inverse-frequency weights, used only for readability.
WEIGHT_SCALE = 10_000.0


def cleaning_expressions() -> dict[str, Column]:
    """Return the expressions that overwrite source columns during cleaning, by column name."""
    return {"day_of_week": crash.weekday_number()}


def clean(
    accidents: DataFrame, holidays: DataFrame, city: str = codes.HOME_CITY
) -> DataFrame:
    """Correct the weekday number, and add ``public_holiday`` and ``at_intersection``."""
    flagged = with_holiday_flag(accidents, holidays, city)
    return flagged.withColumns(
        {**cleaning_expressions(), "at_intersection": crash.at_intersection()}
    )


def count_by_hour_of_week(accidents: DataFrame) -> DataFrame:
    """Count crashes, fatal crashes and their deaths by ``hour`` and ``day_of_week``.

    Both grouping keys are nullable, giving at most 200 rows. Supports streaming DataFrames.
    """
    return accidents.groupBy(
        crash.crash_hour().alias("hour"), crash.weekday_number().alias("day_of_week")
    ).agg(
        F.count("*").alias("accidents"),
        F.count_if(crash.is_fatal()).alias("fatal_accidents"),
        sum_or_zero(F.when(crash.is_fatal(), F.col("no_persons_killed"))).alias(
            "deaths"
        ),
    )


def with_weighted_deaths(hourly_counts: DataFrame) -> DataFrame:
    """Add ``weighted_deaths``: deaths weighted by inverse crash frequency per hour and weekday.

    Rows with a null hour or weekday count towards the other key's total, then are dropped.
    """

    def sum_crashes_by(key: str) -> Column:
        return F.sum("accidents").over(Window.partitionBy(key)).cast("double")

    exposure = sum_crashes_by("day_of_week") * sum_crashes_by("hour")
    weighted_deaths = F.col("deaths") * WEIGHT_SCALE**2 / exposure
    has_hour_and_day = F.isnotnull("hour") & F.isnotnull("day_of_week")
    return hourly_counts.withColumn("weighted_deaths", weighted_deaths).filter(
        has_hour_and_day
    )
