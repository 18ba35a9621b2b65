"""Jobs that create reproducible samples, splits and folds of exact sizes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from roadtoll.functions import crash
from roadtoll.operators import sampling
from roadtoll.operators.copies import COPY, number_copies
from roadtoll.operators.sampling import DEFAULT_SEED
from roadtoll.records.accidents import ACCIDENT_KEY
from roadtoll.records.features import LABEL
from roadtoll.sources.tables import load_table


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each crash a zero-based index in random order."""
    accident_keys = load_table(spark, data_dir, "accident").select(*ACCIDENT_KEY)
    return sampling.shuffle(accident_keys, ACCIDENT_KEY, seed)


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    size: int | Fraction = Fraction(1, 10),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag an exact-size random sample of person rows. Duplicate rows are sampled separately."""
    people = number_copies(
        load_table(spark, data_dir, "person").select("accident_no", "person_id")
    )
    return sampling.mark_sample(people, people.columns, size, seed).drop(COPY)


def undersample_negatives(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag all lethal crashes and an equal-sized random sample of non-lethal crashes."""
    return sampling.undersample(
        _load_labelled_accidents(spark, data_dir), LABEL, ACCIDENT_KEY, seed
    )


def balance_groups(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Flag a sample of people with each injury level undersampled to the minority class size."""
    people = number_copies(
        load_table(spark, data_dir, "person").select(
            "accident_no", "person_id", "inj_level"
        )
    )
    return sampling.balance_classes(people, "inj_level", people.columns, seed).drop(
        COPY
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split crashes 64/16/20 into train, validation and test sets, stratified by lethality."""
    labelled = _load_labelled_accidents(spark, data_dir)
    return sampling.assign_splits(labelled, LABEL, ACCIDENT_KEY, seed=seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign crashes to cross-validation folds, stratified by lethality."""
    labelled = _load_labelled_accidents(spark, data_dir)
    return sampling.assign_folds(labelled, LABEL, ACCIDENT_KEY, folds, seed)


def _load_labelled_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    accident = load_table(spark, data_dir, "accident")
    return accident.select(*ACCIDENT_KEY, crash.is_lethal().alias(LABEL))
