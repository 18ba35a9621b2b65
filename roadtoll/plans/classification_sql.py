"""DuckDB SQL reference queries for the feature selection jobs."""

from roadtoll.plans.features_sql import UNSAMPLED_MODEL_FEATURES
from roadtoll.plans.shared_sql import snap_to_zero_sql, unpivot_sql
from roadtoll.records.features import RECORDED_FEATURES

# Rank features on each fold's training rows. Fold -1 holds out no rows, so it uses the full data.
_FEATURE_RANKINGS = f"""
WITH model AS MATERIALIZED ({UNSAMPLED_MODEL_FEATURES}), cells AS (
    SELECT fold, column_name AS feature, round(value, 9) AS x, is_lethal AS y, count(*) AS c
    FROM (
        SELECT *, unnest([-1, 0, 1, 2, 3]) AS fold
        FROM ({unpivot_sql("model", RECORDED_FEATURES, "DOUBLE", keep="accident_date, is_lethal,")})
    )
    WHERE year(accident_date) & 3 <> fold GROUP BY ALL
), margins AS (
    SELECT *, sum(c) OVER (PARTITION BY fold, feature) AS n,
           sum(c) OVER (PARTITION BY fold, feature, x) AS cx,
           sum(c) OVER (PARTITION BY fold, feature, y) AS cy
    FROM cells
), scores AS (
    SELECT fold, feature, {snap_to_zero_sql("sum(c / n * ln(c * n / (cx * cy)))")} AS mi
    FROM margins GROUP BY fold, feature
)
SELECT *, (row_number() OVER (PARTITION BY fold ORDER BY round(mi, 12) DESC, feature))::INT AS place
FROM scores
"""

SELECT_FEATURES = f"""
SELECT feature, place AS feature_rank, mi FROM ({_FEATURE_RANKINGS}) WHERE fold = -1 AND place <= 25
"""

FEATURE_VOTES = f"""
SELECT feature, (row_number() OVER (ORDER BY votes DESC, first_fold, first_rank))::INT AS vote_rank,
       votes, first_fold, first_rank
FROM (
    SELECT feature, count(*)::INT AS votes, min(fold) AS first_fold,
           arg_min(place, fold) AS first_rank
    FROM ({_FEATURE_RANKINGS}) WHERE fold >= 0 AND place <= 10 GROUP BY feature
)
QUALIFY vote_rank <= 10
"""
