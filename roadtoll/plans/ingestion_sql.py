"""DuckDB SQL equivalents of the ingestion jobs."""

from roadtoll.plans.shared_sql import union_all
from roadtoll.sources.schemas import CRASH_TABLES
from roadtoll.sources.text_fields import NULL_TOKENS

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

_DATASETS = union_all(
    f"SELECT '{name}' AS dataset, {schema.names} AS names"
    for name, schema in CRASH_TABLES.items()
)

_LINES = rf"""
SELECT *, regexp_replace(raw_line, '\r$', '') AS line,
       regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1) AS written,
       regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AND len(written) = len(names) AS is_good
FROM extract_line JOIN ({_DATASETS}) USING (dataset)
"""

_RECORDS = f"""
SELECT dataset, names, [
    CASE WHEN text NOT IN {NULL_TOKENS} THEN text END
    FOR text IN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written]
] AS fields
FROM ({_LINES}) WHERE line_no <> 1 AND is_good
"""

_EXTRACT_INTEGER_TEMPLATE = r"regexp_extract({0}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1)"
_CAST_TEMPLATES = {
    "string": "{0}",
    "int": f"try_cast({_EXTRACT_INTEGER_TEMPLATE} AS INT)",
    "bigint": f"try_cast({_EXTRACT_INTEGER_TEMPLATE} AS BIGINT)",
    "double": r"try_cast(regexp_extract({0}, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DOUBLE)",
    "date": r"try_cast(regexp_extract({0}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)",
}


def _typed_table_sql(dataset: str) -> str:
    columns = (
        _CAST_TEMPLATES[field.dataType.simpleString()].format(f"fields[{index}]")
        + f" AS {field.name}"
        for index, field in enumerate(CRASH_TABLES[dataset], start=1)
    )
    return f"SELECT {', '.join(columns)} FROM ({_RECORDS}) WHERE dataset = '{dataset}'"


INGEST_ACCIDENT_CSV = _typed_table_sql("accident")
INGEST_PERSON_CSV = _typed_table_sql("person")
INGEST_VEHICLE_CSV = _typed_table_sql("vehicle")

VALIDATE_CSV_FILES = rf"""
SELECT file_name, dataset,
       coalesce(bool_and(
           regexp_replace(line, '^\x{{FEFF}}', '') = upper(array_to_string(names, ','))
       ) FILTER (line_no = 1), false) AS header_ok,
       count(*) FILTER (line_no <> 1 AND line = '') AS blank_lines,
       count(*) FILTER (line_no <> 1 AND is_good) AS good_lines,
       count(*) FILTER (line_no <> 1 AND line <> '' AND NOT is_good) AS bad_lines,
       min(line_no) FILTER (line_no <> 1 AND line <> '' AND NOT is_good) AS first_bad_line
FROM ({_LINES}) GROUP BY ALL
"""

INFER_CSV_SCHEMA = rf"""
WITH counts AS (
    SELECT dataset, column_name, count(*) - count(field) AS null_count,
           count(*) FILTER (regexp_full_match(field, ' *[+-]?\d{{1,18}} *')) AS integer_count,
           count(*) FILTER (regexp_full_match(field, ' *[+-]?\d+(\.\d+)? *')) - integer_count
               AS decimal_count,
           count(field) - integer_count - decimal_count AS text_count
    FROM (SELECT dataset, unnest(names) AS column_name, unnest(fields) AS field FROM ({_RECORDS}))
    GROUP BY dataset, column_name
)
SELECT dataset, column_name,
       CASE WHEN text_count > 0 THEN 'string' WHEN decimal_count > 0 THEN 'double'
            WHEN integer_count > 0 THEN 'bigint' END AS inferred_type,
       null_count, integer_count, decimal_count, text_count
FROM counts
"""
