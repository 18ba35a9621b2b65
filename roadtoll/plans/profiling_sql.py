"""DuckDB SQL equivalents of the profiling jobs that compute exact results."""

from roadtoll.plans.profiling import (
    CIRCUMSTANCE_COLUMNS,
    CRASH_MEASURES,
    PERSON_CATEGORIES,
)
from roadtoll.plans.shared_sql import (
    FATAL_RATIO,
    SEVERITY_INDEX,
    snap_to_zero_sql,
    unpivot_sql,
)
from roadtoll.sources.schemas import ACCIDENT

VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({unpivot_sql("person", PERSON_CATEGORIES, "VARCHAR")})
WHERE value IS NOT NULL GROUP BY column_name, value
"""

COMPARE_DISTRIBUTIONS = f"""
SELECT *, 100 * all_count / sum(all_count) OVER same_column AS all_percent,
       100 * fatal_count / nullif(sum(fatal_count) OVER same_column, 0) AS fatal_percent
FROM (
    SELECT column_name, value, count(*) AS all_count, count(*) FILTER (severity = 1) AS fatal_count
    FROM ({unpivot_sql("accident", CIRCUMSTANCE_COLUMNS, "VARCHAR", keep="severity,")})
    WHERE value IS NOT NULL GROUP BY column_name, value
)
WINDOW same_column AS (PARTITION BY column_name)
"""

# Pad with an all-null row so every column is reported for an empty table. Counts are unaffected.
COLUMN_ENTROPY = f"""
WITH padded AS (FROM accident UNION ALL BY NAME SELECT NULL AS accident_no)
SELECT column_name, coalesce(sum(size), 0)::BIGINT AS non_null_rows, count(size) AS classes,
       min(size) AS smallest_class, {snap_to_zero_sql("-sum(p * log2(p))")} AS entropy_bits
FROM (
    SELECT column_name, nullif(count(value), 0) AS size,
           size / sum(count(value)) OVER (PARTITION BY column_name) AS p
    FROM ({unpivot_sql("padded", ACCIDENT.names[1:], "VARCHAR")}) GROUP BY column_name, value
)
GROUP BY column_name
"""

CROSSTAB = """
WITH used AS (
    SELECT dca_code, severity FROM accident WHERE dca_code IS NOT NULL AND severity IS NOT NULL
), grid AS (
    SELECT dca_code, unnest((SELECT list(DISTINCT severity) FROM used)) AS severity
    FROM (SELECT DISTINCT dca_code FROM used)
)
SELECT dca_code, severity, count(used.severity) AS accidents
FROM grid LEFT JOIN used USING (dca_code, severity) GROUP BY ALL
"""

GROUP_PROFILES = f"""
WITH measures AS (
    SELECT *, {SEVERITY_INDEX} AS severity_index, {FATAL_RATIO} AS fatal_ratio
    FROM accident WHERE accident_type IS NOT NULL
)
SELECT accident_type, column_name, count(v) AS value_count, avg(v) AS mean, median(v) AS median,
       {snap_to_zero_sql("stddev_samp(v)")} AS std_dev, min(v) AS min_value, max(v) AS max_value
FROM (
    SELECT *, round_even(value * 100, 0) / 100 AS v
    FROM ({unpivot_sql("measures", CRASH_MEASURES, "DOUBLE", keep="accident_type,")})
)
GROUP BY accident_type, column_name
"""
