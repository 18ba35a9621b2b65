"""Jobs that report crash fatalities and severity by time, location and protection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions import crash
from roadtoll.functions.numeric import sum_or_zero
from roadtoll.operators.ordering import with_presorted_row_number
from roadtoll.operators.ranking import top_k
from roadtoll.records import persons
from roadtoll.records.holidays import with_holiday_flag
from roadtoll.records.vehicles import VEHICLE_KEY
from roadtoll.sources.exports import round_for_export, write_sorted_groups
from roadtoll.sources.tables import load_table, load_tables
from roadtoll.workspace import resolve_output_folder


def holiday_lethality(
    spark: SparkSession, data_dir: str, city: str = codes.HOME_CITY
) -> DataFrame:
    """Compare crashes on public holidays with those on other days, by year and by daylight."""
    accident, holiday = load_tables(spark, data_dir, "accident", "holiday")
    daily_counts = (
        accident.filter(F.isnotnull("accident_date"))
        .groupBy("accident_date", crash.daylight().alias("daylight"))
        .agg(
            F.count("*").alias("accidents"),
            F.sum(crash.is_lethal()).alias("lethal_accidents"),
            sum_or_zero("no_persons_killed").alias("deaths"),
        )
    )
    return (
        with_holiday_flag(daily_counts, holiday, city)
        .groupBy(
            F.year("accident_date").alias("accident_year"), "public_holiday", "daylight"
        )
        .agg(
            F.sum("accidents").alias("accidents"),
            F.count("*").alias("crash_days"),
            F.sum("lethal_accidents").alias("lethal_accidents"),
            F.sum("deaths").alias("deaths"),
        )
        .withColumn("lethal_share", F.col("lethal_accidents") / F.col("accidents"))
    )


def death_rates_by_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death rates by speed zone, enclosure and recorded belt or helmet use.

    The baseline for ``relative_risk`` is protected people in the same speed zone and enclosure.
    """
    accident, person, vehicle = load_tables(
        spark, data_dir, "accident", "person", "vehicle"
    )
    speed_zones = accident.filter(crash.has_speed_limit()).select(
        "accident_no", "speed_zone"
    )
    protected_death_rate = F.max(F.when(F.col("unprotected") == 0, F.col("death_rate")))
    baseline = protected_death_rate.over(
        Window.partitionBy("speed_zone", "in_metal_box")
    )
    totals = [F.sum(name).alias(name) for name in ("persons", "deaths")]
    # Pre-aggregate before each join to avoid skew from crashes involving many people.
    person_counts = person.groupBy(
        *VEHICLE_KEY, "road_user_type_desc", "helmet_belt_worn"
    ).agg(F.count("*").alias("persons"), F.sum(crash.died()).alias("deaths"))
    return (
        persons.classify(person_counts, vehicle, has_hot_keys=False)
        .groupBy("accident_no", *persons.FLAGS)
        .agg(*totals)
        .join(speed_zones, "accident_no")
        .groupBy("speed_zone", *persons.FLAGS)
        .agg(*totals)
        .withColumn("death_rate", F.col("deaths") / F.col("persons"))
        .withColumn("relative_risk", F.try_divide("death_rate", baseline))
    )


def worst_locations(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Return the top ``places`` crash locations, ranked by total severity index.

    Excludes crashes with no coded location. Ties are broken by ascending ``node_id``.
    """
    location_totals = (
        load_table(spark, data_dir, "accident")
        .filter(F.col("node_id") != codes.UNCODED_NODE)
        .groupBy("node_id")
        .agg(
            F.count("*").alias("accidents"),
            F.sum(crash.is_lethal()).alias("lethal_accidents"),
            sum_or_zero(crash.severity_index()).alias("total_severity"),
        )
    )
    return top_k(
        location_totals, [F.desc("total_severity"), "node_id"], places, "place_rank"
    ).select("node_id", "place_rank", "accidents", "lethal_accidents", "total_severity")


def export_sorted_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export crashes as CSV partitioned by severity, newest first, and return row positions.

    Writes a folder per severity under ``accidents_by_severity``.
    """
    columns = ["accident_no", "accident_date", "speed_zone", "fatal_ratio"]
    accident = load_table(spark, data_dir, "accident")
    rounded = round_for_export(
        accident.withColumn("fatal_ratio", crash.fatal_ratio()).select(
            "severity", *columns
        )
    )
    sort_order = [
        F.desc_nulls_last("accident_date"),
        F.desc_nulls_last("speed_zone"),
        "accident_no",
    ]
    path = f"{resolve_output_folder(spark, output_dir)}/accidents_by_severity"
    exported = write_sorted_groups(rounded, "severity", columns, sort_order, path)
    return with_presorted_row_number(exported, "rows_before", by=["severity"]).select(
        "accident_no",
        "severity",
        (F.col("rows_before") + 1).alias("position"),
        "accident_date",
        "speed_zone",
        "fatal_ratio",
    )
