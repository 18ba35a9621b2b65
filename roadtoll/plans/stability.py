"""Job that measures how the association matrices vary under random sampling and imputation.

All runs are batched into the same few passes over the data. Sampling does not depend on imputed
values, so each run samples first and then imputes only the sampled people.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.concurrency import run_concurrently
from roadtoll.functions import crash
from roadtoll.functions.numeric import snap_to_zero
from roadtoll.functions.randomness import fingerprint
from roadtoll.functions.recoding import flag
from roadtoll.operators.association import count_pairs, mutual_information
from roadtoll.operators.copies import number_copies
from roadtoll.operators.filtering import complete_cases
from roadtoll.operators.imputation import RUN
from roadtoll.operators.joins import join_aggregated
from roadtoll.operators.metrics import TIE_DECIMALS
from roadtoll.operators.ranking import union_labelled
from roadtoll.operators.sampling import undersample_runs
from roadtoll.plans import associations
from roadtoll.records import persons
from roadtoll.records.accidents import ACCIDENT_KEY
from roadtoll.records.balanced import PERSON_ATTRIBUTES
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import LABEL, build_crash_variables
from roadtoll.workspace import stage

Imputer = Callable[[DataFrame], DataFrame]


def association_stability(
    spark: SparkSession, data_dir: str, runs: int = 30, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Recompute the balanced association matrices with new samples and imputations for each run.

    Returns each pair's mean and standard deviation across runs, and ``top_share``: the fraction of
    runs in which the predictor had the highest mutual information with the outcome. Ties are broken
    by predictor name. Requires raw tables, because saved ones do not identify imputed values.
    """
    if runs < 1:
        raise ValueError("There must be at least one run.")
    if cleaning.saved_dir:
        raise ValueError(
            "Saved tables are already imputed, so they cannot be imputed again."
        )
    accident, person, vehicle = cleaning.raw(
        spark, data_dir, "accident", "person", "vehicle"
    )
    cleaned_columns = persons.cleaned_columns(cleaning.placeholders)
    projection = {
        name: cleaned_columns[name] for name in (*ACCIDENT_KEY, *PERSON_ATTRIBUTES)
    }
    unimputed = persons.materialise_recorded_flags(
        person, vehicle, projection, placeholders=cleaning.placeholders
    )
    people = number_copies(unimputed, spread_by=ACCIDENT_KEY)
    impute = persons.fit_flag_imputer(people, runs=runs)

    def compute_crash_stability() -> DataFrame:
        samples = _build_crash_samples(accident, people, impute, runs)
        return _summarise_across_runs(
            samples, associations.CRASH_PREDICTORS, associations.CRASH_OUTCOMES, runs
        )

    def compute_person_stability() -> DataFrame:
        labelled = people.withColumns(
            {"dead": crash.died(), "key": fingerprint(people.columns)}
        )
        samples = impute(undersample_runs(labelled, "dead", ["key"], runs))
        return _summarise_across_runs(
            samples, associations.PERSON_PREDICTORS, associations.PERSON_OUTCOMES, runs
        )

    crash_stats, person_stats = run_concurrently(
        spark, [compute_crash_stability, compute_person_stability]
    )
    return union_labelled({"accident": crash_stats, "person": person_stats}, "analysis")


def _build_crash_samples(
    accidents: DataFrame, people: DataFrame, impute: Imputer, runs: int
) -> DataFrame:
    """Build one balanced, separately imputed sample per run from crashes with person records."""
    variables = build_crash_variables(accidents, people, F.lit(0))
    crashes = stage(
        variables.filter(F.isnotnull("unprotected_ratio")).drop("unprotected_ratio")
    )
    sampled_crashes = stage(undersample_runs(crashes, LABEL, ACCIDENT_KEY, runs))

    def collect_run_ids(samples: DataFrame) -> DataFrame:
        return samples.groupBy(*crashes.columns).agg(F.collect_list(RUN).alias(RUN))

    sampled_people = join_aggregated(
        people, sampled_crashes, ACCIDENT_KEY, collect_run_ids, key_source=people
    )
    people_by_run = sampled_people.withColumn(RUN, F.explode(RUN))
    unprotected_ratio = F.avg("unprotected").alias("unprotected_ratio")
    return impute(people_by_run).groupBy(RUN, *crashes.columns).agg(unprotected_ratio)


def _summarise_across_runs(
    samples: DataFrame, predictors: Sequence[str], outcomes: Sequence[str], runs: int
) -> DataFrame:
    samples = stage(samples.select(RUN, *predictors, *outcomes))
    pair_counts = count_pairs(
        complete_cases(samples), list(product(predictors, outcomes)), by=[RUN]
    )
    mi_rank_window = Window.partitionBy(RUN, "y_name").orderBy(
        F.round("mi", TIE_DECIMALS).desc(), "x_name"
    )
    is_top = F.isnotnull("mi") & (F.row_number().over(mi_rank_window) == 1)
    return (
        mutual_information(pair_counts.split_by(RUN, runs))
        .withColumn("is_top", flag(is_top))
        .groupBy(F.col("x_name").alias("predictor"), F.col("y_name").alias("outcome"))
        .agg(
            F.lit(runs).alias("runs"),
            F.lit(samples.count() // runs).cast("bigint").alias("sample_rows"),
            F.avg("mi").alias("mean_mi"),
            snap_to_zero(F.stddev("mi")).alias("std_mi"),
            F.avg("nmi").alias("mean_nmi"),
            snap_to_zero(F.stddev("nmi")).alias("std_nmi"),
            F.avg("is_top").alias("top_share"),
        )
    )
