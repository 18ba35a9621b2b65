"""Data quality jobs that audit cleaning changes, dropped rows and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.numeric import sum_or_zero
from roadtoll.functions.recoding import named
from roadtoll.operators.joins import aggregate_by_keys
from roadtoll.operators.profiles import count_changes, null_profile
from roadtoll.operators.ranking import union_labelled
from roadtoll.records import accidents, persons, vehicles
from roadtoll.sources.tables import load_table, load_tables

# Record types in the link audit. A person with a vehicle id also produces an occupant record.
_ACCIDENT, _PERSON, _VEHICLE, _OCCUPANT = range(4)


def complete_case_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that complete-case filtering drops, per table and per column.

    ``only_null_rows`` counts rows where only that column is null, which ignoring it would retain.
    """
    accident, person, vehicle, holiday = load_tables(
        spark, data_dir, "accident", "person", "vehicle", "holiday"
    )
    # Imputed flags are never null, so use a constant to skip the expensive random imputation.
    flags = dict.fromkeys(persons.FLAGS, F.lit(codes.UNKNOWN))
    cleaned = {
        "accident": accidents.clean(accident, holiday),
        "person": person.select(*named({**persons.cleaned_columns(), **flags})),
        "vehicle": vehicles.clean(vehicle),
    }
    return union_labelled(
        {name: null_profile(df) for name, df in cleaned.items()}, "table_name"
    )


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct value change made by cleaning, with the number of cells affected."""
    cleaning_exprs = {
        "accident": accidents.cleaning_expressions(),
        "person": persons.text_cleaning_expressions(),
        "vehicle": vehicles.repairs(),
    }
    changes = {
        table: count_changes(load_table(spark, data_dir, table), exprs)
        for table, exprs in cleaning_exprs.items()
    }
    return union_labelled(changes, "table_name")


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes whose records would be dropped or duplicated by a join.

    A crash is listed if it has no accident row or no person rows, its ``no_persons`` differs from
    its person row count, it has duplicate person or vehicle ids, or a person references a missing
    vehicle.

    The tables are unioned and aggregated instead of joined, with a bounded number of rows per task.
    Skewed crash keys are split across tasks.
    """
    accident, person, vehicle = load_tables(
        spark, data_dir, "accident", "person", "vehicle"
    )

    def tag_records(df: DataFrame, kind: int, **source_columns: str) -> DataFrame:
        columns = {name: F.col(source) for name, source in source_columns.items()}
        return df.select("accident_no", F.lit(kind).alias("kind"), *named(columns))

    stacked = (
        tag_records(person, _PERSON, id="person_id")
        .unionByName(
            tag_records(
                person.filter(F.isnotnull("vehicle_id")), _OCCUPANT, id="vehicle_id"
            )
        )
        .unionByName(tag_records(vehicle, _VEHICLE, id="vehicle_id"))
        .unionByName(
            tag_records(accident, _ACCIDENT, stated="no_persons"),
            allowMissingColumns=True,
        )
    )
    has_violation = (
        ~F.col("has_accident")
        | (F.col("person_rows") == 0)
        | (F.col("stated_persons") != F.col("person_rows"))
        | (F.greatest("repeated_persons", "repeated_vehicles", "unlinked_persons") > 0)
    )
    return aggregate_by_keys(stacked, ["accident_no"], _count_links).filter(
        has_violation
    )


def _count_links(stacked: DataFrame) -> DataFrame:
    """Count records per person id and vehicle id, then roll the counts up per crash."""
    kind = F.col("kind")
    counts_by_id = stacked.groupBy(
        "accident_no", (kind == _PERSON).alias("is_person"), "id"
    ).agg(
        F.bool_or(kind == _ACCIDENT).alias("has_accident"),
        F.max("stated").alias("stated_persons"),
        F.count_if(kind == _PERSON).alias("person_rows"),
        F.count_if(kind == _VEHICLE).alias("vehicle_rows"),
        F.count_if(kind == _OCCUPANT).alias("occupants"),
    )
    has_vehicle = F.col("vehicle_rows") > 0
    aggregations = {
        "has_accident": F.bool_or("has_accident"),
        "stated_persons": F.max("stated_persons"),
        "person_rows": sum_or_zero("person_rows"),
        "vehicle_rows": sum_or_zero("vehicle_rows"),
        "repeated_persons": sum_or_zero("person_rows") - F.count_if("is_person"),
        "repeated_vehicles": sum_or_zero("vehicle_rows") - F.count_if(has_vehicle),
        "unlinked_persons": sum_or_zero(F.when(~has_vehicle, F.col("occupants"))),
    }
    return counts_by_id.groupBy("accident_no").agg(*named(aggregations))
