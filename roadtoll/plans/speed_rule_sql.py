"""DuckDB SQL equivalents of the speed-rule jobs."""

from roadtoll.plans.shared_sql import IS_LETHAL

_CRASHES = f"""
SELECT year(accident_date)::INT AS accident_year, accident_date >= DATE '2022-01-01' AS is_test,
       speed_zone, {IS_LETHAL} AS actual, (speed_zone >= 80)::INT AS predicted
FROM accident WHERE speed_zone < 120 AND accident_date IS NOT NULL
"""

_COUNTS_AND_SCORES = """
count(*) FILTER (is_test AND actual = 1 AND predicted = 1) AS tp,
count(*) FILTER (is_test AND actual = 1 AND predicted = 0) AS fn,
count(*) FILTER (is_test AND actual = 0 AND predicted = 1) AS fp,
count(*) FILTER (is_test AND actual = 0 AND predicted = 0) AS tn,
coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
"""

CONFUSION_MATRIX = f"""
WITH crashes AS ({_CRASHES}), grid AS (
    SELECT accident_year, unnest([1, 1, 0, 0]) AS actual, unnest([1, 0, 1, 0]) AS predicted
    FROM (SELECT DISTINCT accident_year FROM crashes)
)
SELECT grid.*, count(speed_zone) AS accidents
FROM grid LEFT JOIN crashes USING (accident_year, actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_SCORES = f"""
SELECT count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       100 * avg((actual = predicted)::INT) FILTER (NOT is_test) AS train_accuracy,
       100 * avg((actual = predicted)::INT) FILTER (is_test) AS test_accuracy,
       train_accuracy - test_accuracy AS accuracy_gap, {_COUNTS_AND_SCORES}
FROM ({_CRASHES})
"""

THRESHOLD_SEARCH = f"""
WITH trials AS (
    SELECT threshold::INT AS threshold, accident_year & 3 AS fold, true AS is_test, actual,
           (speed_zone >= threshold)::INT AS predicted
    FROM (SELECT *, unnest(range(30, 120, 10)) AS threshold FROM ({_CRASHES}))
), means AS (
    SELECT threshold, count(*)::INT AS folds, avg(f1_score) AS mean_f1,
           avg(recall_score) AS mean_recall, avg(precision_score) AS mean_precision
    FROM (SELECT threshold, {_COUNTS_AND_SCORES} FROM trials GROUP BY threshold, fold)
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY round(mean_f1, 12) DESC, threshold) = 1 AS is_best FROM means
"""
