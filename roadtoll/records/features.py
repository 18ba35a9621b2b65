"""Feature engineering for the statistical analyses and the models."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions import crash
from roadtoll.functions.parsing import band_upper_bound
from roadtoll.functions.recoding import cyclic_encode, flag, is_not_in, named, one_hot
from roadtoll.operators.filtering import all_not_null
from roadtoll.operators.joins import join_parent, join_aggregated
from roadtoll.records.persons import (
    shares_per_accident,
    unprotected_ratios,
    with_imputed_flags,
)

LABEL = "is_lethal"

MODEL_FEATURES = (
    "speed_zone",
    "no_of_vehicles",
    "no_persons",
    "unprotected_ratio",
    "light_condition",
    "accident_month",
    "public_holiday",
    *codes.CRASH_TYPE_FEATURES,
    *codes.GEOMETRY_FEATURES,
    *codes.AGE_FEATURES,
    *codes.SEX_FEATURES,
    "hour_sin",
    "hour_cos",
    *codes.WEEKDAY_FEATURES,
)

# Model features that do not depend on random imputation.
RECORDED_FEATURES = tuple(
    name for name in MODEL_FEATURES if name != "unprotected_ratio"
)

# Model features that can be derived from the accident table alone.
ACCIDENT_FEATURES = tuple(
    name
    for name in RECORDED_FEATURES
    if name not in {"public_holiday", *codes.AGE_FEATURES, *codes.SEX_FEATURES}
)

HAZARD_ATTRIBUTES = (
    "unprotected",
    "speed_zone",
    "max_age",
    "is_male",
    "light_condition",
    "severity_index",
    "severity",
)


def encode(accidents: DataFrame) -> DataFrame:
    """Add month, hour and cyclic hour features; one-hot encode crash type, geometry and weekday."""
    with_time_parts = accidents.withColumns(
        {"accident_month": F.month("accident_date"), "hour": crash.crash_hour()}
    )
    return with_time_parts.withColumns(
        {
            **cyclic_encode(F.col("hour"), 24, "hour"),
            **one_hot(F.col("accident_type_desc"), codes.CRASH_TYPE_FEATURES),
            **one_hot(F.col("road_geometry_desc"), codes.GEOMETRY_FEATURES),
            **one_hot(F.col("day_week_desc"), codes.WEEKDAY_FEATURES),
        }
    )


def build_model_table(
    complete_accidents: DataFrame,
    complete_persons: DataFrame,
    keep: Sequence[Column | str] = ("accident_no",),
) -> DataFrame:
    """Return ``MODEL_FEATURES`` and the label for each eligible crash.

    Eligible crashes have a valid time, person records and a speed zone in the model's range.
    """
    has_valid_time = crash.crash_hour().isNotNull()
    eligible = complete_accidents.filter(
        crash.is_in_model_speed_range() & has_valid_time
    )
    aggregate_shares = partial(shares_per_accident, unprotected=F.col("unprotected"))
    return encode(
        join_aggregated(eligible, complete_persons, ["accident_no"], aggregate_shares)
    ).select(*keep, *MODEL_FEATURES, crash.is_lethal().alias(LABEL))


def build_accident_only_table(accidents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``ACCIDENT_FEATURES`` and the label, dropping rows with any null feature."""
    return (
        encode(accidents.filter(crash.is_in_model_speed_range()))
        .select(*keep, *ACCIDENT_FEATURES, crash.is_lethal().alias(LABEL))
        .filter(all_not_null(ACCIDENT_FEATURES))
    )


def build_crash_variables(
    accidents: DataFrame, persons: DataFrame, unprotected: Column
) -> DataFrame:
    """Return the predictor and outcome variables for each crash.

    ``unprotected_ratio`` is null for crashes without person records.
    """
    derived_columns = {
        "at_intersection": crash.at_intersection(),
        LABEL: crash.is_lethal(),
        "fatal_ratio": crash.fatal_ratio(),
    }
    source_columns = (
        "accident_no",
        "no_of_vehicles",
        "accident_type",
        "road_geometry",
        "severity",
    )
    crashes = accidents.select(*source_columns, *named(derived_columns))
    flags = persons.select("accident_no", unprotected.alias("unprotected"))
    aggregate_ratios = partial(unprotected_ratios, unprotected=F.col("unprotected"))
    return join_aggregated(crashes, flags, ["accident_no"], aggregate_ratios, "left")


def build_unimputed_crash_variables(
    accidents: DataFrame, raw_persons: DataFrame
) -> DataFrame:
    """Return crash variables, computing ``unprotected_ratio`` from recorded protection only."""
    return build_crash_variables(accidents, raw_persons, crash.unprotected_flag())


def motorists_in_fatal_crashes(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Return ``HAZARD_ATTRIBUTES`` for drivers, riders and passengers in fatal crashes.

    Excludes people of unknown sex or age. ``persons`` must already have the ``unprotected`` flag.
    """
    motorists = persons.filter(_is_motorist())
    crashes = _select_fatal_crashes(accidents)
    enriched = join_parent(motorists, crashes, ["accident_no"]).withColumns(
        _motorist_attributes()
    )
    return enriched.select("accident_no", "person_id", *HAZARD_ATTRIBUTES)


def build_imputed_motorists(
    accidents: DataFrame,
    raw_persons: DataFrame,
    raw_vehicles: DataFrame,
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS,
) -> DataFrame:
    """Build ``motorists_in_fatal_crashes`` from raw persons, imputing only the selected rows."""
    crashes = _select_fatal_crashes(accidents)
    keep = {
        name: F.col(name) for name in ("person_id", *crashes.columns)
    } | _motorist_attributes()
    is_fatal_crash_motorist = F.isnotnull("severity") & _is_motorist()
    imputed = with_imputed_flags(
        raw_persons,
        raw_vehicles,
        keep,
        is_fatal_crash_motorist,
        placeholders,
        crashes=crashes,
    )
    return imputed.select("accident_no", "person_id", *HAZARD_ATTRIBUTES)


def _select_fatal_crashes(accidents: DataFrame) -> DataFrame:
    return accidents.filter(crash.is_fatal() & crash.has_speed_limit()).select(
        "accident_no",
        "speed_zone",
        "light_condition",
        "severity",
        crash.severity_index().alias("severity_index"),
    )


def _motorist_attributes() -> dict[str, Column]:
    return {
        "max_age": band_upper_bound(F.col("age_group")),
        "is_male": flag(F.col("sex") == "M"),
    }


def _is_motorist() -> Column:
    return (
        F.col("sex").isin("M", "F")
        & is_not_in(F.col("road_user_type"), codes.NON_MOTORISED_ROAD_USERS)
        & (_motorist_attributes()["max_age"] != 0)
    )
