"""DuckDB SQL reference queries for the feature jobs, excluding their randomised steps."""

from roadtoll import codes
from roadtoll.plans import shared_sql as shared
from roadtoll.plans.preprocessing_sql import CLEAN_ACCIDENTS, UNIMPUTED_PERSONS
from roadtoll.sources.schemas import VEHICLE


def _one_hot_sql(template: str, **vocabularies: dict[str, str]) -> str:
    return ", ".join(
        template.format(f"({column} IS NOT DISTINCT FROM '{level}')::INT")
        + f" AS {name}"
        for column, vocabulary in vocabularies.items()
        for name, level in vocabulary.items()
    )


_SHARES = _one_hot_sql("avg({})", age_group=codes.AGE_FEATURES, sex=codes.SEX_FEATURES)
_INDICATORS = _one_hot_sql(
    "{}",
    accident_type_desc=codes.CRASH_TYPE_FEATURES,
    road_geometry_desc=codes.GEOMETRY_FEATURES,
    day_week_desc=codes.WEEKDAY_FEATURES,
)

ACCIDENT_OUTCOMES = f"""
SELECT accident_no, {shared.DAYLIGHT} AS daylight, {shared.IS_LETHAL} AS is_lethal,
       {shared.FATAL_RATIO} AS fatal_ratio, {shared.SEVERITY_INDEX} AS severity_index
FROM accident
"""

ENCODE_ACCIDENTS = f"""
SELECT accident_no, month(accident_date)::INT AS accident_month, {shared.HOUR} AS hour,
       {shared.snap_to_zero_sql("sin(2 * pi() * hour / 24)")} AS hour_sin,
       {shared.snap_to_zero_sql("cos(2 * pi() * hour / 24)")} AS hour_cos, {_INDICATORS}
FROM accident
"""

ACCIDENT_PERSON_SHARES = f"""
SELECT * REPLACE (coalesce(persons, 0) AS persons)
FROM (SELECT accident_no FROM accident) LEFT JOIN (
    SELECT accident_no, count(*) AS persons, avg({shared.UNPROTECTED}) AS unprotected_ratio,
           {_SHARES}
    FROM person GROUP BY accident_no
) USING (accident_no)
"""

INVERSE_FREQUENCY_WEIGHTS = f"""
SELECT accident_no, hour, day AS day_of_week,
       10000 / nullif(count(day) OVER (PARTITION BY day), 0) AS day_weight,
       10000 / nullif(count(hour) OVER (PARTITION BY hour), 0) AS hour_weight,
       no_persons_killed * day_weight * hour_weight AS weighted_deaths
FROM (SELECT *, {shared.HOUR} AS hour, {shared.WEEKDAY} AS day FROM accident)
"""

_NUMERIC = [
    field.name for field in VEHICLE if field.dataType.simpleString() != "string"
]
_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL) AS {c}" for c in _NUMERIC
)
_SCALED_COLUMNS = ", ".join(
    f"({c} - min({c}) OVER ()) / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1) AS {c}"
    for c in _NUMERIC
)

MINMAX_SCALE = f"""
SELECT accident_no, vehicle_id, {_SCALED_COLUMNS} FROM (SELECT * REPLACE ({_FINITE_COLUMNS}) FROM vehicle)
"""


def _category_codes_sql(column: str) -> str:
    return f"""
    SELECT {column}, row_number() OVER (ORDER BY min(place)) - 1 AS code
    FROM (SELECT *, row_number() OVER (ORDER BY accident_no, vehicle_id, {column}) AS place
          FROM vehicle)
    WHERE {column} IS NOT NULL GROUP BY {column}
    """


FACTORIZE_CATEGORIES = f"""
SELECT accident_no, vehicle_id, coalesce(makes.code, -1) AS make_code,
       coalesce(models.code, -1) AS model_code, coalesce(styles.code, -1) AS body_style_code
FROM vehicle
LEFT JOIN ({_category_codes_sql("vehicle_make")}) makes USING (vehicle_make)
LEFT JOIN ({_category_codes_sql("vehicle_model")}) models USING (vehicle_model)
LEFT JOIN ({_category_codes_sql("vehicle_body_style")}) styles USING (vehicle_body_style)
"""

# The model table before sampling, with lower and upper bounds for the imputed unprotected ratio.
UNSAMPLED_MODEL_FEATURES = f"""
SELECT * FROM (
    SELECT accident_no, accident_date, speed_zone, no_of_vehicles, no_persons, light_condition,
           public_holiday, {shared.IS_LETHAL} AS is_lethal
    FROM ({CLEAN_ACCIDENTS}) WHERE COLUMNS(*) IS NOT NULL AND speed_zone < 120
)
JOIN ({ENCODE_ACCIDENTS}) USING (accident_no)
JOIN (
    SELECT accident_no, avg((unprotected = 1)::INT) AS least_unprotected_ratio,
           avg((unprotected > 0)::INT) AS greatest_unprotected_ratio, {_SHARES}
    FROM ({UNIMPUTED_PERSONS}) WHERE COLUMNS(*) IS NOT NULL GROUP BY accident_no
) USING (accident_no)
WHERE hour IS NOT NULL
"""
