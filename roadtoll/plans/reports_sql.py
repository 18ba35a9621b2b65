"""DuckDB SQL equivalents of the report jobs."""

from roadtoll.plans.preprocessing_sql import CLASSIFIED_PERSON_ROWS, CLEAN_ACCIDENTS
from roadtoll.plans.shared_sql import DAYLIGHT, FATAL_RATIO, IS_LETHAL, SEVERITY_INDEX

HOLIDAY_LETHALITY = f"""
SELECT year(accident_date)::INT AS accident_year, public_holiday, {DAYLIGHT} AS daylight,
       count(*) AS accidents, count(DISTINCT accident_date) AS crash_days,
       sum({IS_LETHAL})::BIGINT AS lethal_accidents,
       coalesce(sum(no_persons_killed), 0)::BIGINT AS deaths, avg({IS_LETHAL}) AS lethal_share
FROM ({CLEAN_ACCIDENTS}) WHERE accident_date IS NOT NULL GROUP BY ALL
"""

DEATH_RATES_BY_PROTECTION = f"""
WITH rates AS (
    SELECT speed_zone, in_metal_box, unprotected, count(*) AS persons,
           count(*) FILTER (inj_level = 1) AS deaths, deaths / persons AS death_rate
    FROM ({CLASSIFIED_PERSON_ROWS}) JOIN accident USING (accident_no)
    WHERE speed_zone <= 130 GROUP BY speed_zone, in_metal_box, unprotected
)
SELECT rates.*, rates.death_rate / nullif(protected.death_rate, 0) AS relative_risk
FROM rates LEFT JOIN (FROM rates WHERE unprotected = 0) protected USING (speed_zone, in_metal_box)
"""

WORST_LOCATIONS = f"""
SELECT node_id, (row_number() OVER (ORDER BY total_severity DESC, node_id))::INT AS place_rank,
       accidents, lethal_accidents, total_severity
FROM (
    SELECT node_id, count(*) AS accidents, sum({IS_LETHAL})::BIGINT AS lethal_accidents,
           coalesce(sum({SEVERITY_INDEX}), 0)::BIGINT AS total_severity
    FROM accident WHERE node_id <> 0 GROUP BY node_id
)
QUALIFY place_rank <= 100
"""

EXPORT_SORTED_GROUPS = f"""
SELECT accident_no, severity,
       row_number() OVER (
           PARTITION BY severity
           ORDER BY accident_date DESC NULLS LAST, speed_zone DESC NULLS LAST, accident_no
       ) AS position,
       accident_date, speed_zone, round_even({FATAL_RATIO} * 100, 0) / 100 AS fatal_ratio
FROM accident WHERE severity IS NOT NULL
"""
