"""Convert CSV string fields to typed columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
)

from roadtoll.functions import parsing
from roadtoll.functions.recoding import nullify_placeholders

# Strings that spreadsheets and data tools use for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def replace_null_tokens(
    fields: Column, null_tokens: Collection[str] = NULL_TOKENS
) -> Column:
    """Replace each null token in the ``fields`` array with null."""
    return F.transform(fields, lambda field: nullify_placeholders(field, null_tokens))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast an array of fields to the schema by position. Values that cannot be cast become null."""
    return [
        _convert(F.get(fields, position), column.dataType).alias(column.name)
        for position, column in enumerate(schema)
    ]


def _convert(text: Column, data_type: DataType) -> Column:
    match data_type:
        case IntegralType():
            return parsing.whole_number(text, data_type.simpleString())
        case FractionalType():
            return parsing.plain_decimal(text).try_cast(data_type.simpleString())
        case DateType():
            return parsing.iso_date(text)
        case _:
            return text.try_cast(data_type.simpleString())


def infer_types(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits all values at each ``position`` in the ``fields`` array.

    Also returns the null, integer, decimal and text counts that determine ``inferred_type``, which
    is null if all values are null.
    """
    field = F.col("field")
    value_type = (
        F.when(field.isNull(), "null")
        .when(parsing.is_long(field), "integer")
        .when(parsing.is_plain_decimal(field), "decimal")
        .otherwise("text")
    )
    counts = {
        name: F.count_if(F.col("kind") == name)
        for name in ("null", "integer", "decimal", "text")
    }
    inferred_type = (
        F.when(counts["text"] > 0, "string")
        .when(counts["decimal"] > 0, "double")
        .when(counts["integer"] > 0, "bigint")
    )
    return (
        records.select(*by, F.posexplode_outer("fields").alias("position", "field"))
        .withColumn("kind", value_type)
        .groupBy(*by, "position")
        .agg(
            inferred_type.alias("inferred_type"),
            *(count.alias(f"{name}_count") for name, count in counts.items()),
        )
    )
