"""DuckDB SQL equivalent of the regression diagnostics job.

The other regression jobs need Student's t distribution, which DuckDB lacks.
"""

from roadtoll.plans.shared_sql import RECORDED_CRASHES

OLS_DIAGNOSTICS = f"""
WITH centred AS (
    SELECT accident_no, fatal_ratio - avg(fatal_ratio) OVER () AS y,
           no_of_vehicles - avg(no_of_vehicles) OVER () AS a,
           unprotected_ratio - avg(unprotected_ratio) OVER () AS b
    FROM ({RECORDED_CRASHES})
    WHERE fatal_ratio IS NOT NULL AND no_of_vehicles IS NOT NULL AND unprotected_ratio IS NOT NULL
), products AS (
    SELECT *, sum(a * a) OVER () AS aa, sum(a * b) OVER () AS ab, sum(b * b) OVER () AS bb,
           sum(a * y) OVER () AS ya, sum(b * y) OVER () AS yb
    FROM centred
), residuals AS (
    SELECT y, y - (a * (ya * bb - yb * ab) + b * (yb * aa - ya * ab))
                  / nullif(aa * bb - ab * ab, 0) AS e,
           e - lag(e) OVER (ORDER BY accident_no) AS step
    FROM products
), sums AS (
    SELECT count(*) AS n, nullif(sum(e * e), 0) AS ssr, nullif(sum(y * y), 0) AS sst,
           avg(e ** 3) AS m3, avg(e ** 4) AS m4, sum(step * step) AS steps
    FROM residuals
)
SELECT n, 1 - ssr / sst AS r_squared, 1 - (1 - r_squared) * (n - 1) / (n - 3) AS adj_r_squared,
       ((sst - ssr) / 2) / (ssr / (n - 3)) AS f_statistic,
       -(n / 2) * (ln(2 * pi() * ssr / n) + 1) AS log_likelihood,
       6 - 2 * log_likelihood AS aic, 3 * ln(nullif(n, 0)) - 2 * log_likelihood AS bic,
       m3 / (ssr / n) ** 1.5 AS residual_skew, m4 / (ssr / n) ** 2 AS residual_kurtosis,
       n / 6 * (residual_skew ** 2 + (residual_kurtosis - 3) ** 2 / 4) AS jarque_bera,
       steps / ssr AS durbin_watson
FROM sums
"""
