"""DuckDB reference SQL for the streaming aggregations after all input has been processed."""

from roadtoll.plans.revisions_sql import UPSERT_ACCIDENT_REVISIONS
from roadtoll.plans.shared_sql import IS_LETHAL, UNPROTECTED
from roadtoll.plans.time_clusters_sql import HOURS_OF_WEEK

STREAM_DEATH_GRID = HOURS_OF_WEEK

STREAM_UNPROTECTED_RATIO = f"""
SELECT accident_no, severity, count(*) AS persons, count(*) FILTER (inj_level = 1) AS deaths,
       count({UNPROTECTED}) AS known_persons, avg({UNPROTECTED}) AS unprotected_ratio
FROM person JOIN accident USING (accident_no) GROUP BY accident_no, severity
"""

STREAM_REVISED_TOLL = f"""
SELECT date_trunc('month', accident_date)::DATE AS month_start, count(*) AS accidents,
       sum({IS_LETHAL})::BIGINT AS lethal_accidents,
       coalesce(sum(no_persons_killed), 0)::BIGINT AS deaths,
       coalesce(sum(no_persons_inj_2), 0)::BIGINT AS serious_injuries
FROM ({UPSERT_ACCIDENT_REVISIONS}) WHERE accident_date IS NOT NULL GROUP BY month_start
"""
