"""Derived columns computed from a single accident or person row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.numeric import safe_divide, weighted_sum
from roadtoll.functions.parsing import hour_of_day, number
from roadtoll.functions.recoding import to_binary_flag, flag, map_values


def crash_hour() -> Column:
    return hour_of_day(F.col("accident_time"))


def weekday_number() -> Column:
    """Return the day of the week, from Sunday = 1 to Saturday = 7.

    Derived from the weekday name because the stored number is often wrong.
    """
    return map_values(F.col("day_week_desc"), codes.WEEKDAY_NUMBERS)


def at_intersection() -> Column:
    return flag(F.col("road_geometry").isin(*codes.INTERSECTION_GEOMETRIES))


def daylight() -> Column:
    """Return 1 if the light condition is day, dusk or dawn, otherwise 0."""
    return flag(F.col("light_condition").isin(*codes.DAYLIGHT_CONDITIONS))


def has_speed_limit() -> Column:
    """Check whether the speed zone is a real limit, not a sentinel for "other" or "unknown"."""
    return F.col("speed_zone") <= codes.MAX_SPEED_LIMIT


def is_in_model_speed_range() -> Column:
    return F.col("speed_zone") < codes.MODEL_SPEED_CEILING


def is_fatal() -> Column:
    """Check whether the crash's severity code is fatal. This can disagree with ``is_lethal``."""
    return F.col("severity") == codes.FATAL_SEVERITY


def is_lethal() -> Column:
    """Return 1 if the crash has at least one recorded fatality, otherwise 0."""
    return flag(F.col("no_persons_killed") > 0)


def fatal_ratio() -> Column:
    """Return the fraction of people in the crash who were killed."""
    return safe_divide(F.col("no_persons_killed"), F.col("no_persons"))


def severity_index() -> Column:
    """Return the crash's casualty count, weighted by injury severity."""
    return weighted_sum(codes.SEVERITY_WEIGHTS)


def died() -> Column:
    """Return 1 if the person was killed, otherwise 0."""
    return flag(F.col("inj_level") == codes.FATAL_INJURY)


def unprotected_flag() -> Column:
    """Return 1 if no belt or helmet was worn, 0 if one was, and null if unknown."""
    code = number(F.col("helmet_belt_worn"))
    return to_binary_flag(
        code, ones=codes.UNPROTECTED_CODES, zeros=codes.PROTECTED_CODES
    )


def enclosed_flag_from_vehicle() -> Column:
    """Return 1 if the vehicle type has a cabin, 0 if it does not, and null if unknown."""
    return to_binary_flag(
        F.col("vehicle_type"),
        ones=codes.ENCLOSED_VEHICLE_TYPES,
        zeros=codes.EXPOSED_VEHICLE_TYPES,
    )


def enclosed_flag_from_road_user() -> Column:
    """Return 1 if the road user type travels in a cabin, 0 if not, and null if ambiguous."""
    return to_binary_flag(
        F.col("road_user_type_desc"),
        ones=codes.ENCLOSED_ROAD_USERS,
        zeros=codes.EXPOSED_ROAD_USERS,
    )


def fill_unknown_flag(binary_flag: Column) -> Column:
    """Replace nulls in a 0/1 flag with ``codes.UNKNOWN``."""
    return F.coalesce(binary_flag, F.lit(codes.UNKNOWN))
