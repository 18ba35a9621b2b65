"""Class-balanced samples shared by the statistical analyses and the models.

Deaths are rare, so the full tables are highly imbalanced. Each sample keeps all positive cases and
randomly undersamples the negative cases to match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import crash
from roadtoll.operators.copies import number_copies
from roadtoll.operators.sampling import assign_splits, undersample
from roadtoll.operators.trees import Examples
from roadtoll.records import persons
from roadtoll.records.accidents import ACCIDENT_KEY
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import LABEL, build_crash_variables, build_model_table
from roadtoll.workspace import stage

PERSON_ATTRIBUTES = ("sex", "age_group", "road_user_type", "inj_level")


def balanced_crashes(accidents: DataFrame, cleaned_persons: DataFrame) -> DataFrame:
    """Return crash variables, using imputed protection, for a balanced sample of crashes.

    Crashes without person records are excluded.
    """
    variables = build_crash_variables(accidents, cleaned_persons, F.col("unprotected"))
    crashes_with_people = stage(variables.filter(F.isnotnull("unprotected_ratio")))
    return _materialise_sample(undersample(crashes_with_people, LABEL, ACCIDENT_KEY))


def load_balanced_crashes(
    spark: SparkSession, data_dir: str, cleaning: Cleaning
) -> DataFrame:
    people = cleaning.persons(spark, data_dir, ACCIDENT_KEY)
    return balanced_crashes(cleaning.accidents(spark, data_dir), people)


def build_balanced_person_sample(cleaned_persons: DataFrame) -> DataFrame:
    """Return ``PERSON_ATTRIBUTES``, both flags and ``dead`` for a balanced sample of people.

    Duplicate rows are numbered to make them unique.
    """
    people = number_copies(
        cleaned_persons.select(
            *PERSON_ATTRIBUTES, *persons.FLAGS, crash.died().alias("dead")
        )
    )
    return _materialise_sample(undersample(people, "dead", people.columns))


def build_model_table_with_sample_flag(
    complete_accidents: DataFrame, complete_persons: DataFrame
) -> DataFrame:
    """Build the full model table, with ``in_sample`` flagging the balanced modelling sample."""
    table = stage(build_model_table(complete_accidents, complete_persons))
    return undersample(table, LABEL, ACCIDENT_KEY)


def split_sample(flagged_df: DataFrame) -> Examples:
    """Split the ``in_sample`` rows 64/16/20 into train, validation and test sets."""
    sample = flagged_df.filter("in_sample").drop("in_sample")
    return Examples(
        stage(assign_splits(sample, LABEL, ACCIDENT_KEY)), LABEL, ACCIDENT_KEY
    )


def _materialise_sample(flagged_df: DataFrame) -> DataFrame:
    return stage(flagged_df.filter("in_sample").drop("in_sample"))
