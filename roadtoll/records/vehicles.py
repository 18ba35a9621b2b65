"""Clean the vehicle table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.recoding import recode, impute_from_related

VEHICLE_KEY = ("accident_no", "vehicle_id")


def repairs() -> dict[str, Column]:
    """Return the cleaning expressions by column name. Each builds on the previous one."""
    body_style = recode(F.col("vehicle_body_style"), codes.BODY_STYLE_SYNONYMS)
    description = impute_from_related(
        F.col("vehicle_type_desc"),
        missing=codes.MISSING_VEHICLE_TYPE_DESC,
        evidence=body_style,
        implied=codes.BODY_STYLE_TO_DESCRIPTION,
    )
    type_code = impute_from_related(
        F.col("vehicle_type"),
        missing=codes.MISSING_VEHICLE_TYPE,
        evidence=description,
        implied=codes.DESCRIPTION_TO_VEHICLE_TYPE,
    )
    return {
        "vehicle_body_style": body_style,
        "vehicle_type_desc": description,
        "vehicle_type": type_code,
    }


def clean(vehicles: DataFrame) -> DataFrame:
    """Standardise body styles and use them to impute missing vehicle types."""
    return vehicles.withColumns(repairs())


def type_per_vehicle(cleaned: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one ``vehicle_type`` per vehicle, taking the minimum if cleaned records conflict."""
    return cleaned.groupBy(*key).agg(F.min("vehicle_type").alias("vehicle_type"))
