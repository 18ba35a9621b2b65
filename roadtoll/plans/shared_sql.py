"""Expressions shared by the DuckDB SQL equivalents of the jobs.

Code values are deliberately duplicated here so that a mistake in ``roadtoll.codes`` fails a test.
"""

from collections.abc import Iterable

IS_LETHAL = "coalesce(no_persons_killed > 0, false)::INT"
AT_INTERSECTION = "coalesce(road_geometry BETWEEN 1 AND 4, false)::INT"
DAYLIGHT = "coalesce(light_condition IN (1, 2), false)::INT"
FATAL_RATIO = "(no_persons_killed::DOUBLE / nullif(no_persons, 0))"
SEVERITY_INDEX = "(3 * no_persons_killed::BIGINT + 2 * no_persons_inj_2::BIGINT + no_persons_inj_3::BIGINT)"

HOUR = """CASE WHEN regexp_full_match(accident_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_cast(split_part(accident_time, ':', 1) AS INT) END"""

WEEKDAY = """list_position(
    ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'], day_week_desc
)::INT"""

UNPROTECTED = """CASE WHEN try_cast(helmet_belt_worn AS DOUBLE) IN (1, 3, 6) THEN 0
    WHEN try_cast(helmet_belt_worn AS DOUBLE) IN (2, 4, 5, 7, 8) THEN 1 END"""

# All crashes, with the unprotected ratio computed over people whose protection is recorded.
RECORDED_CRASHES = f"""
SELECT accident_no, no_of_vehicles, accident_type, road_geometry, severity, unprotected_ratio,
       {AT_INTERSECTION} AS at_intersection, {IS_LETHAL} AS is_lethal, {FATAL_RATIO} AS fatal_ratio
FROM accident
LEFT JOIN (SELECT accident_no, avg({UNPROTECTED}) AS unprotected_ratio FROM person GROUP BY ALL)
    USING (accident_no)
"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def unpivot_sql(
    table: str, columns: Iterable[str], value_type: str, keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value``.

    The expressions in ``keep`` are prepended to the select list.
    """
    return union_all(
        f"SELECT {keep} '{name}' AS column_name, {name}::{value_type} AS value FROM {table}"
        for name in columns
    )


def snap_to_zero_sql(expression: str) -> str:
    return f"CASE WHEN abs({expression}) < 1e-12 THEN 0 ELSE {expression} END"


def mutual_information_sql(table: str, x: str, y: str) -> str:
    """Build SQL that computes mutual information as the standard sum over a contingency table.

    The query returns one row with ``n``, ``categories``, ``mi`` and ``nmi``.
    """
    return f"""
    WITH cells AS (
        SELECT {x} AS x, {y} AS y, count(*) AS c FROM {table}
        WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY 1, 2
    ), shares AS (
        SELECT x, c, c / sum(c) OVER () AS p,
               sum(c) OVER (PARTITION BY x) / sum(c) OVER () AS px,
               sum(c) OVER (PARTITION BY y) / sum(c) OVER () AS py
        FROM cells
    )
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(DISTINCT x) AS categories,
           {snap_to_zero_sql("sum(p * ln(p / (px * py)))")} AS mi,
           mi / nullif(-sum(p * ln(px * py)) / 2, 0) AS nmi
    FROM shares
    """
