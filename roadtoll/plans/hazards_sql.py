"""DuckDB SQL equivalents of the hazard jobs that do not fit a clustering model."""

from roadtoll.plans.shared_sql import SEVERITY_INDEX, UNPROTECTED, snap_to_zero_sql

HAZARD_POPULATION = f"""
SELECT accident_no, person_id, coalesce({UNPROTECTED}, 2) AS unprotected, speed_zone,
       try_cast(regexp_extract(
           if(age_group LIKE '%-%', split_part(age_group, '-', 2), replace(age_group, '+', '')),
           '^ *([0-9]{{1,9}}) *$', 1
       ) AS INT) AS max_age,
       (sex = 'M')::INT AS is_male, light_condition, {SEVERITY_INDEX} AS severity_index, severity
FROM person JOIN accident USING (accident_no)
WHERE severity = 1 AND speed_zone <= 130 AND sex IN ('M', 'F')
  AND coalesce(road_user_type NOT IN (1, 6, 9), true) AND max_age <> 0
"""

ASSIGN_CLUSTERS = f"""
WITH people AS (
    SELECT accident_no, person_id, speed_zone, {UNPROTECTED} AS unprotected, speed_zone::DOUBLE AS v
    FROM person JOIN accident USING (accident_no)
    WHERE speed_zone <= 130 AND unprotected IS NOT NULL
), measured AS (
    SELECT *, coalesce((v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0), 0) AS s,
           [(s - 0.25) ** 2 + unprotected, (s - 0.75) ** 2 + unprotected,
            (s - 0.25) ** 2 + (1 - unprotected), (s - 0.75) ** 2 + (1 - unprotected)] AS distances,
           [round(distance, 9) FOR distance IN distances] AS rounded
    FROM people
)
SELECT accident_no, person_id, speed_zone, unprotected,
       (list_position(rounded, list_min(rounded)) - 1)::INT AS cluster,
       {snap_to_zero_sql("distances[cluster + 1]")} AS squared_distance
FROM measured
"""
