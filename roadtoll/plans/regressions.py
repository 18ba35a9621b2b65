"""Jobs that regress the fatality ratio on vehicle count and the proportion unprotected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators import trends
from roadtoll.operators.diagnostics import STATISTICS, compute_diagnostics
from roadtoll.operators.filtering import complete_cases
from roadtoll.operators.ranking import union_labelled
from roadtoll.operators.regression import Fit, coefficient_table, fit_least_squares
from roadtoll.records.balanced import load_balanced_crashes
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import build_unimputed_crash_variables
from roadtoll.sources.tables import load_tables
from roadtoll.workspace import stage

TARGET = "fatal_ratio"
PREDICTORS = ("no_of_vehicles", "unprotected_ratio")
MODELS = {
    "both": PREDICTORS,
    "vehicles": ("no_of_vehicles",),
    "unprotected": ("unprotected_ratio",),
}

# In the regression over all crashes, p-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-9


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model on all crashes, with standard errors, t-tests and 95% intervals."""
    coefficients = coefficient_table(
        spark, _fit_full_model(_load_crash_variables(spark, data_dir))
    ).drop("r_squared")
    p_value = F.col("p_value")
    return coefficients.withColumn(
        "p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit and residual diagnostics for the regression over all crashes."""
    return diagnose_regression(_load_crash_variables(spark, data_dir)).select(
        "n", *STATISTICS
    )


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line per predictor on all crashes, with a 95% confidence band at observed values."""
    return fit_trend_lines(_load_crash_variables(spark, data_dir))


def trend_bootstrap_band(
    spark: SparkSession, data_dir: str, resamples: int = 1000
) -> DataFrame:
    """Bootstrap 95% confidence bands for the trend lines, without assuming normal errors."""
    points = trends.count_points(
        _load_crash_variables(spark, data_dir), TARGET, PREDICTORS
    )
    return trends.bootstrap_bands(points, resamples)


def fatal_ratio_regression(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Fit the full and single-predictor models on a sample balanced by crash lethality."""
    return compare_models(load_balanced_crashes(spark, data_dir, cleaning))


def balanced_ols_diagnostics(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute all regression diagnostics on the balanced sample, including normality tests."""
    return diagnose_regression(load_balanced_crashes(spark, data_dir, cleaning))


def balanced_trend_line(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Fit a line per predictor on the balanced sample, with a 95% confidence band."""
    return fit_trend_lines(load_balanced_crashes(spark, data_dir, cleaning))


def compare_models(sample: DataFrame) -> DataFrame:
    """Fit each model in ``MODELS`` and return one row per model and term."""
    fits = fit_least_squares(sample, TARGET, MODELS)
    tables = {
        name: coefficient_table(sample.sparkSession, fit) for name, fit in fits.items()
    }
    return union_labelled(tables, "model").select(
        "model",
        "term",
        F.lit(sample.count()).cast("bigint").alias("sample_rows"),
        F.col("n").alias("used_rows"),
        "coefficient",
        "std_error",
        "t_value",
        "p_value",
        "r_squared",
    )


def diagnose_regression(crashes: DataFrame) -> DataFrame:
    """Fit the model with both predictors and return one row of diagnostics."""
    complete = stage(complete_cases(crashes.select("accident_no", TARGET, *PREDICTORS)))
    return compute_diagnostics(
        complete, _fit_full_model(complete), order=["accident_no"]
    )


def fit_trend_lines(crashes: DataFrame) -> DataFrame:
    """Fit the trend lines and return one row per predictor and observed value."""
    lines = trends.trend_lines(trends.count_points(crashes, TARGET, PREDICTORS))
    return lines.withColumnRenamed("rows", "accidents")


def _fit_full_model(crashes: DataFrame) -> Fit:
    return fit_least_squares(crashes, TARGET, {"both": PREDICTORS})["both"]


def _load_crash_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unimputed_crash_variables(
        *load_tables(spark, data_dir, "accident", "person")
    )
