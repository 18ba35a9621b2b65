"""Load cleaned records for analysis, by cleaning raw tables or reading previously saved output."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from roadtoll import codes
from roadtoll.operators.filtering import all_not_null
from roadtoll.records import accidents, features, persons
from roadtoll.sources.csv_files import read_csv_lossless
from roadtoll.sources.schemas import ACCIDENT, PERSON, TABLES
from roadtoll.sources.tables import load_table
from roadtoll.sources.text_fields import NULL_TOKENS

# Data types of the columns that cleaning adds or casts, by table.
_CLEANED_TYPES = {
    "accident": dict.fromkeys(("public_holiday", "at_intersection"), IntegerType()),
    "person": {
        "helmet_belt_worn": DoubleType(),
        **dict.fromkeys(persons.FLAGS, IntegerType()),
    },
    "vehicle": {},
}


def read_cleaned(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a cleaning job's output folder, exactly as it was saved."""
    column_types = {
        field.name: field.dataType for field in TABLES[table_name]
    } | _CLEANED_TYPES[table_name]
    schema = StructType([StructField(*column) for column in column_types.items()])
    return read_csv_lossless(spark, f"{folder}/{table_name}", schema)


@dataclass(frozen=True)
class Cleaning:
    """Configuration for loading and cleaning a job's input records.

    ``saved_dir`` is an output folder of ``preprocess_all``. If set, analyses read the cleaned
    tables from it and produce the same results as they would from the raw tables.

    Otherwise ``null_tokens`` and ``multi_line`` control raw CSV parsing, and ``placeholders`` in
    person records are replaced with null. In both modes, a complete case is a row with no nulls in
    its table's required columns.
    """

    saved_dir: str | None = None
    required_accident_columns: Sequence[str] = tuple(ACCIDENT.names)
    required_person_columns: Sequence[str] = tuple(PERSON.names)
    null_tokens: Collection[str] = NULL_TOKENS
    placeholders: Collection[str] = codes.PERSON_PLACEHOLDERS
    multi_line: bool = False

    def raw(
        self, spark: SparkSession, data_dir: str, *table_names: str
    ) -> list[DataFrame]:
        return [
            load_table(spark, data_dir, name, self.null_tokens, self.multi_line)
            for name in table_names
        ]

    def required_columns(self, table_name: str) -> Sequence[str]:
        required_by_table = {
            "accident": self.required_accident_columns,
            "person": self.required_person_columns,
        }
        return required_by_table.get(table_name, TABLES[table_name].names)

    def accidents(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load all crashes, for analyses that only use columns unaffected by cleaning."""
        if self.saved_dir:
            return read_cleaned(spark, self.saved_dir, "accident")
        return self.raw(spark, data_dir, "accident")[0]

    def complete_accidents(self, spark: SparkSession, data_dir: str) -> DataFrame:
        cleaned = self.accidents(spark, data_dir)
        if not self.saved_dir:
            cleaned = accidents.clean(cleaned, *self.raw(spark, data_dir, "holiday"))
        return cleaned.filter(all_not_null(self.required_accident_columns))

    def persons(
        self,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str],
        complete: bool = False,
    ) -> DataFrame:
        """Load the cleaned person ``columns`` and both flags, optionally for complete cases only."""
        required = self.required_person_columns if complete else ()
        if self.saved_dir:
            cleaned = read_cleaned(spark, self.saved_dir, "person")
            return cleaned.filter(all_not_null(required)).select(
                *columns, *persons.FLAGS
            )
        person, vehicle = self.raw(spark, data_dir, "person", "vehicle")
        return persons.clean(person, vehicle, columns, required, self.placeholders)

    def motorists(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load ``motorists_in_fatal_crashes`` with imputed protection."""
        if self.saved_dir:
            cleaned = read_cleaned(spark, self.saved_dir, "person")
            return features.motorists_in_fatal_crashes(
                self.accidents(spark, data_dir), cleaned
            )
        tables = self.raw(spark, data_dir, "accident", "person", "vehicle")
        return features.build_imputed_motorists(*tables, self.placeholders)

    def model_inputs(
        self, spark: SparkSession, data_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Load the complete-case accident and person inputs for ``build_model_table``."""
        people = self.persons(
            spark, data_dir, ["accident_no", "age_group", "sex"], complete=True
        )
        return self.complete_accidents(spark, data_dir), people
