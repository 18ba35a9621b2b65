"""DuckDB SQL equivalent of the ``death_grid`` job."""

from roadtoll.plans.features_sql import INVERSE_FREQUENCY_WEIGHTS
from roadtoll.plans.shared_sql import snap_to_zero_sql

# One row per hour of the week with at least one crash.
HOURS_OF_WEEK = f"""
SELECT hour, weights.day_of_week, count(*) AS accidents,
       count(*) FILTER (severity = 1) AS fatal_accidents,
       coalesce(sum(no_persons_killed) FILTER (severity = 1), 0)::BIGINT AS deaths,
       deaths * min(day_weight) * min(hour_weight) AS weighted_deaths
FROM ({INVERSE_FREQUENCY_WEIGHTS}) weights JOIN accident USING (accident_no)
WHERE hour IS NOT NULL AND weights.day_of_week IS NOT NULL
GROUP BY hour, weights.day_of_week
"""


def _min_max_scale_sql(column: str) -> str:
    value_range = f"nullif(max({column}) OVER () - min({column}) OVER (), 0)"
    return f"coalesce(2 * ({column} - min({column}) OVER ()) / {value_range} - 1, -1) AS scaled_{column}"


DEATH_GRID = f"""
SELECT * EXCLUDE (accidents),
       {snap_to_zero_sql("sin(2 * pi() * day_of_week / 7)")} AS day_sin,
       {snap_to_zero_sql("cos(2 * pi() * day_of_week / 7)")} AS day_cos,
       {snap_to_zero_sql("sin(2 * pi() * hour / 24)")} AS hour_sin,
       {snap_to_zero_sql("cos(2 * pi() * hour / 24)")} AS hour_cos,
       {_min_max_scale_sql("deaths")}, {_min_max_scale_sql("weighted_deaths")}
FROM ({HOURS_OF_WEEK}) WHERE fatal_accidents > 0
"""
