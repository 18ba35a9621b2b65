"""Feature engineering jobs that derive numeric inputs for statistics and models from crash data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import crash
from roadtoll.operators.encoding import factorize, with_inverse_frequency
from roadtoll.operators.scaling import numeric_columns, scale_to_range
from roadtoll.records import accidents, features, persons, vehicles
from roadtoll.records.balanced import build_model_table_with_sample_flag
from roadtoll.records.cleaning import Cleaning
from roadtoll.sources.tables import load_table, load_tables


def accident_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each crash's daylight flag, lethality flag, fatality ratio and severity index.

    The index weights a death as 3, a serious injury as 2 and a minor injury as 1.
    """
    return load_table(spark, data_dir, "accident").select(
        "accident_no",
        crash.daylight().alias("daylight"),
        crash.is_lethal().alias("is_lethal"),
        crash.fatal_ratio().alias("fatal_ratio"),
        crash.severity_index().alias("severity_index"),
    )


def encode_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each crash's month, hour, type, road geometry and weekday as numeric features.

    The hour also gets a cyclical sine/cosine encoding, so that 23:00 is adjacent to midnight.
    """
    accident = load_table(spark, data_dir, "accident")
    return features.encode(accident).drop(*set(accident.columns) - {"accident_no"})


def accident_person_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crash's share of people unprotected, by age group and by sex, without imputing.

    The unprotected share excludes people whose protection is unknown. The age and sex shares use
    all people as the denominator, so they can sum to less than 1.
    """
    accident, person = load_tables(spark, data_dir, "accident", "person")
    shares = persons.shares_per_accident(person, crash.unprotected_flag())
    return (
        accident.select("accident_no")
        .join(shares, "accident_no", "left")
        .fillna(0, ["persons"])
    )


def inverse_frequency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each crash by the inverse frequency of its weekday and hour.

    This makes quiet and busy periods comparable. The weights sum to 10,000 within each weekday and
    within each hour.
    """
    crashes = load_table(spark, data_dir, "accident").withColumns(
        {"hour": crash.crash_hour(), "day_of_week": crash.weekday_number()}
    )
    weight_columns = {"day_of_week": "day_weight", "hour": "hour_weight"}
    weighted_deaths = (
        F.col("no_persons_killed") * F.col("day_weight") * F.col("hour_weight")
    )
    return with_inverse_frequency(
        crashes, weight_columns, accidents.WEIGHT_SCALE
    ).select(
        "accident_no",
        "hour",
        "day_of_week",
        *weight_columns.values(),
        weighted_deaths.alias("weighted_deaths")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every numeric column of the vehicle table to [0, 1].

    This gives the columns equal weight in distance calculations. A constant column becomes 0.
    """
    vehicle = load_table(spark, data_dir, "vehicle")
    columns = numeric_columns(vehicle)
    scaled = scale_to_range(vehicle, {name: name for name in columns})
    return scaled.select(*vehicles.VEHICLE_KEY, *columns)


def factorize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode vehicle make, model and body style from 0 in order of first appearance.

    First appearance is determined by crash and vehicle id order. Nulls are encoded as -1.
    """
    output_columns = {
        "vehicle_make": "make_code",
        "vehicle_model": "model_code",
        "vehicle_body_style": "body_style_code",
    }
    encoded = factorize(
        load_table(spark, data_dir, "vehicle"),
        output_columns,
        order=vehicles.VEHICLE_KEY,
    )
    return encoded.select(*vehicles.VEHICLE_KEY, *output_columns.values())


def model_features(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Build the 48 model features from complete cases, and flag a class-balanced sample.

    Lethal crashes are the minority class, so ``in_sample`` flags all of them and an equal number
    of non-lethal crashes.
    """
    return build_model_table_with_sample_flag(*cleaning.model_inputs(spark, data_dir))
