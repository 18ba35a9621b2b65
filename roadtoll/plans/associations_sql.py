"""DuckDB SQL reference queries for the association jobs that do not use sampling."""

from itertools import combinations, product

from roadtoll.plans import associations as jobs
from roadtoll.plans.preprocessing_sql import CLEAN_VEHICLES
from roadtoll.plans.shared_sql import (
    AT_INTERSECTION,
    IS_LETHAL,
    RECORDED_CRASHES,
    mutual_information_sql,
    union_all,
)

_CRASH_PAIRS = union_all(
    f"SELECT '{x}' AS predictor, '{y}' AS outcome, n, mi, nmi FROM ({mutual_information_sql('used', x, y)})"
    for x, y in product(jobs.CRASH_PREDICTORS, jobs.CRASH_OUTCOMES)
)

MUTUAL_INFORMATION_MATRIX = f"""
WITH used AS MATERIALIZED (FROM ({RECORDED_CRASHES}) WHERE COLUMNS(*) IS NOT NULL) {_CRASH_PAIRS}
"""

_VEHICLE_PAIRS = union_all(
    f"SELECT '{x}' AS predictor, * FROM ({mutual_information_sql('used', x, 'died')})"
    for x in jobs.VEHICLE_PREDICTORS
)

VEHICLE_ASSOCIATIONS = f"""
WITH used AS MATERIALIZED (
    FROM ({CLEAN_VEHICLES}) JOIN (
        SELECT accident_no, vehicle_id, count(*) FILTER (inj_level = 1) > 0 AS died
        FROM person GROUP BY accident_no, vehicle_id
    ) USING (accident_no, vehicle_id)
) {_VEHICLE_PAIRS}
"""


def _chi_square_sql(table: str, x: str, y: str) -> str:
    """Build a single-row query for ``n``, ``r``, ``k`` and ``chi_square``.

    The statistic is summed over every cell of the contingency table, including empty cells.
    """
    return f"""
    WITH cells AS (
        SELECT {x} AS x, {y} AS y, count(*) AS observed FROM {table}
        WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY 1, 2
    ), grid AS (
        SELECT x, unnest((SELECT list(DISTINCT y) FROM cells)) AS y
        FROM (SELECT DISTINCT x FROM cells)
    ), filled AS (
        SELECT x, y, coalesce(observed, 0) AS o,
               sum(o) OVER (PARTITION BY x) * sum(o) OVER (PARTITION BY y) / sum(o) OVER () AS e,
               count(DISTINCT x) OVER () = 2 AND count(DISTINCT y) OVER () = 2 AS is_two_by_two
        FROM grid LEFT JOIN cells USING (x, y)
    )
    SELECT coalesce(sum(o), 0)::BIGINT AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k,
           sum(greatest(abs(o - e) - if(is_two_by_two, 0.5, 0), 0) ** 2 / e) AS chi_square
    FROM filled
    """


_CHI_SQUARE_ROWS = union_all(
    f"""SELECT '{x}' AS predictor, n, if(n > 0, (r - 1) * (k - 1), NULL) AS degrees_of_freedom,
               chi_square
        FROM ({_chi_square_sql("flagged", x, "is_lethal")})"""
    for x in jobs.TESTED_CIRCUMSTANCES
)

CHI_SQUARE_TESTS = f"""
WITH flagged AS (
    SELECT *, {AT_INTERSECTION} AS at_intersection, {IS_LETHAL} AS is_lethal FROM accident
) {_CHI_SQUARE_ROWS}
"""

_COLUMN_PAIR_STATISTICS = union_all(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, * FROM ({_chi_square_sql('accident', a, b)})"
    for a, b in combinations(jobs.ACCIDENT_CATEGORIES, 2)
)

CRAMERS_V_MATRIX = f"""
SELECT *, CASE WHEN n >= 2 THEN sqrt(
    greatest(0, chi_square / n - (r - 1) * (k - 1) / (n - 1))
    / nullif(least(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)) - 1, 0)
) END AS cramers_v
FROM ({_COLUMN_PAIR_STATISTICS})
"""
