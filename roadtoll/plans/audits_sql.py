"""DuckDB SQL reference queries for the audit jobs."""

from roadtoll.plans import preprocessing_sql as cleaning
from roadtoll.plans.shared_sql import WEEKDAY, union_all

# An all-null sentinel row, ignored by the counts, keeps an empty table's columns in the result.
COMPLETE_CASE_LOSS = union_all(
    f"""
    SELECT '{table}' AS table_name, column_name, count(nulls) AS total_rows,
           count(*) FILTER (nulls = 0) AS complete_rows, count(*) FILTER (missing = 1) AS null_rows,
           count(*) FILTER (missing = 1 AND nulls = 1) AS only_null_rows
    FROM (
        SELECT *, list_sum([*COLUMNS(*)]) AS nulls
        FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({cleaned}))
        UNION ALL BY NAME SELECT NULL AS nulls
    ) UNPIVOT INCLUDE NULLS (missing FOR column_name IN (COLUMNS(* EXCLUDE nulls)))
    GROUP BY column_name
    """
    for table, cleaned in (
        ("accident", cleaning.CLEAN_ACCIDENTS),
        ("person", cleaning.UNIMPUTED_PERSONS),
        ("vehicle", cleaning.CLEAN_VEHICLES),
    )
)

_PERSON_TEXT_COLUMNS = """accident_no, person_id, vehicle_id, sex, age_group, inj_level_desc,
    road_user_type_desc, licence_state, taken_hospital"""

REPAIR_AUDIT = f"""
WITH vehicles AS ({cleaning.VEHICLE_REPAIRS}),
cells (table_name, column_name, old_value, new_value) AS (
    SELECT 'accident', 'day_of_week', day_of_week::VARCHAR, {WEEKDAY}::VARCHAR FROM accident
    UNION ALL SELECT 'vehicle', 'vehicle_body_style', vehicle_body_style, new_style FROM vehicles
    UNION ALL SELECT 'vehicle', 'vehicle_type_desc', vehicle_type_desc, new_desc FROM vehicles
    UNION ALL SELECT 'vehicle', 'vehicle_type', vehicle_type::VARCHAR, new_type::VARCHAR
              FROM vehicles
    UNION ALL SELECT 'person', 'seating_position', seating_position,
                     if(seat IN {cleaning.PLACEHOLDERS}, NULL, seat)
              FROM (SELECT *, {cleaning.IMPUTED_SEATING_POSITION} AS seat FROM person)
    UNION ALL SELECT 'person', name, value, NULL FROM (UNPIVOT person ON {_PERSON_TEXT_COLUMNS})
              WHERE value IN {cleaning.PLACEHOLDERS}
)
SELECT *, count(*) AS cells FROM cells WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL
"""

LINK_AUDIT = """
WITH people AS (
    SELECT accident_no, count(*) AS n, count(DISTINCT person_id) AS ids,
           count(*) FILTER (vehicle_id IS NOT NULL AND found IS NULL) AS unlinked
    FROM person LEFT JOIN (SELECT DISTINCT accident_no, vehicle_id, true AS found FROM vehicle)
        USING (accident_no, vehicle_id)
    GROUP BY accident_no
), vehicles AS (
    SELECT accident_no, count(*) AS n, count(DISTINCT vehicle_id) AS ids FROM vehicle GROUP BY ALL
), crashes AS (
    SELECT accident_no, accident.accident_no IS NOT NULL AS has_accident,
           no_persons AS stated_persons,
           coalesce(people.n, 0) AS person_rows, coalesce(vehicles.n, 0) AS vehicle_rows,
           coalesce(people.n - people.ids, 0) AS repeated_persons,
           coalesce(vehicles.n - vehicles.ids, 0) AS repeated_vehicles,
           coalesce(unlinked, 0) AS unlinked_persons
    FROM accident FULL JOIN people USING (accident_no) FULL JOIN vehicles USING (accident_no)
)
SELECT * FROM crashes
WHERE NOT has_accident OR person_rows = 0 OR stated_persons <> person_rows
   OR repeated_persons > 0 OR repeated_vehicles > 0 OR unlinked_persons > 0
"""
