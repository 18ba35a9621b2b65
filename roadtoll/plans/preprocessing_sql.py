"""DuckDB SQL equivalents of the preprocessing jobs, excluding random imputation."""

from roadtoll.plans.shared_sql import AT_INTERSECTION, UNPROTECTED, WEEKDAY, union_all

HOLIDAY_CALENDAR = r"""
SELECT city, day AS holiday_date, count(*) AS entries,
       bool_or(coalesce(national_holiday, false)) AS is_national
FROM (
    SELECT *, regexp_extract(holiday_date, '^\d\d?/\d\d?/\d{4}$') AS readable,
           try_strptime(readable, '%d/%m/%Y')::DATE AS day
    FROM holiday
) UNPIVOT INCLUDE NULLS (
    kept FOR city IN (adelaide, brisbane, canberra, darwin, hobart, melbourne, perth, sydney)
)
WHERE day IS NOT NULL AND (national_holiday OR kept = 1)
GROUP BY city, day
"""

# Select list that cleans any relation of accident records.
CLEANED_ACCIDENT_COLUMNS = f"""
* REPLACE ({WEEKDAY} AS day_of_week),
coalesce(accident_date IN (SELECT holiday_date FROM ({HOLIDAY_CALENDAR}) WHERE city = 'melbourne'),
         false)::INT AS public_holiday,
{AT_INTERSECTION} AS at_intersection
"""

CLEAN_ACCIDENTS = f"SELECT {CLEANED_ACCIDENT_COLUMNS} FROM accident"

# Vehicle rows with corrected values alongside the original columns.
VEHICLE_REPAIRS = """
SELECT *,
       CASE vehicle_body_style WHEN 'OF SHD' THEN 'OF/SHD' WHEN 'SEDAN' THEN 'SED'
            ELSE vehicle_body_style END AS new_style,
       CASE WHEN vehicle_type_desc IS DISTINCT FROM 'Not Applicable' THEN vehicle_type_desc
            WHEN new_style = 'SED' THEN 'Car'
            WHEN new_style IN ('WAGON', 'S WAG') THEN 'Station Wagon'
            WHEN new_style = 'TRAY' THEN 'Utility'
            WHEN new_style IN ('P MVR', 'CONVRT') THEN 'Prime Mover (No of Trailers Unknown)'
            WHEN new_style IN ('TIPPER', 'SKIP C') THEN 'Heavy Vehicle'
            ELSE vehicle_type_desc END AS new_desc,
       CASE WHEN vehicle_type IS DISTINCT FROM 18 THEN vehicle_type
            WHEN new_desc = 'Car' THEN 1
            WHEN new_desc = 'Station Wagon' THEN 2
            WHEN new_desc = 'Utility' THEN 4
            WHEN new_desc = 'Prime Mover (No of Trailers Unknown)' THEN 6
            WHEN new_desc = 'Heavy Vehicle' THEN 72
            ELSE vehicle_type END AS new_type
FROM vehicle
"""

CLEAN_VEHICLES = f"""
SELECT * EXCLUDE (new_style, new_desc, new_type) REPLACE (
    new_style AS vehicle_body_style, new_desc AS vehicle_type_desc, new_type AS vehicle_type
) FROM ({VEHICLE_REPAIRS})
"""

PLACEHOLDERS = "('', 'NA', 'N/A', 'NK', 'Unknown', 'Not Known')"
IMPUTED_SEATING_POSITION = """if(road_user_type = 2 AND regexp_full_match(coalesce(seating_position, ''), ' *'),
    'D', seating_position)"""


def _nullify_placeholders_sql(column: str) -> str:
    return f"if({column} IN {PLACEHOLDERS}, NULL, {column}) AS {column}"


# The cleaned person table without the enclosure and protection flags.
NORMALISED_PERSONS = f"""
SELECT {_nullify_placeholders_sql("accident_no")}, {_nullify_placeholders_sql("person_id")}, {_nullify_placeholders_sql("vehicle_id")}, {_nullify_placeholders_sql("sex")},
       {_nullify_placeholders_sql("age_group")}, inj_level, {_nullify_placeholders_sql("inj_level_desc")}, {_nullify_placeholders_sql("seating_position")},
       if(isfinite(belt), belt, NULL) AS helmet_belt_worn, road_user_type,
       {_nullify_placeholders_sql("road_user_type_desc")}, {_nullify_placeholders_sql("licence_state")}, {_nullify_placeholders_sql("taken_hospital")},
       ejected_code
FROM (
    SELECT * REPLACE ({IMPUTED_SEATING_POSITION} AS seating_position),
           try_cast(helmet_belt_worn AS DOUBLE) AS belt
    FROM person
)
"""


def _with_flags_sql(person_relation: str) -> str:
    return f"""
    SELECT *,
           CASE WHEN vehicle_type BETWEEN 1 AND 9 OR vehicle_type BETWEEN 60 AND 63
                     OR vehicle_type IN (15, 16, 19, 27, 71, 72) THEN 1
                WHEN vehicle_type BETWEEN 10 AND 14 OR vehicle_type = 20 THEN 0
                WHEN road_user_type_desc = 'Passengers' THEN 1
                WHEN road_user_type_desc IN ('Bicyclists', 'E-scooter Rider', 'Pedestrians',
                                             'Motorcyclists', 'Pillion Passengers') THEN 0
                ELSE 2 END AS in_metal_box,
           coalesce({UNPROTECTED}, 2) AS unprotected
    FROM {person_relation} LEFT JOIN (
        SELECT accident_no, vehicle_id, min(vehicle_type) AS vehicle_type
        FROM ({CLEAN_VEHICLES}) GROUP BY accident_no, vehicle_id
    ) USING (accident_no, vehicle_id)
    """


# The cleaned person table before imputation, with unknown flags coded as 2.
UNIMPUTED_PERSONS = f"SELECT * EXCLUDE (vehicle_type) FROM ({_with_flags_sql(f'({NORMALISED_PERSONS})')})"

# The raw person table with each person's vehicle type and flags.
CLASSIFIED_PERSON_ROWS = _with_flags_sql("person")

CLASSIFY_PERSONS = f"""
SELECT accident_no, person_id, vehicle_id, vehicle_type, in_metal_box, unprotected
FROM ({CLASSIFIED_PERSON_ROWS})
"""

PROTECTION_SHARES = f"""
WITH classified AS ({CLASSIFY_PERSONS})
SELECT in_metal_box, count(*) AS persons,
       CASE WHEN in_metal_box < 2
            THEN persons / (SELECT count(*) FROM classified WHERE in_metal_box < 2)
       END AS enclosure_share,
       count(*) FILTER (unprotected = 0) AS protected_persons,
       count(*) FILTER (unprotected = 1) AS unprotected_persons,
       count(*) FILTER (unprotected = 2) AS unknown_persons,
       avg(nullif(unprotected, 2)) AS unprotected_share
FROM classified GROUP BY in_metal_box
"""

PREPROCESS_ALL = union_all(
    f"""SELECT '{table}{suffix}' AS output_name, (SELECT count(*) FROM {table}) AS input_rows,
               count(*) AS written_rows, {column_count} AS column_count
        FROM ({cleaned_sql}) WHERE {predicate}"""
    for table, cleaned_sql, column_count in (
        ("vehicle", CLEAN_VEHICLES, 37),
        ("person", NORMALISED_PERSONS, 16),
        ("accident", CLEAN_ACCIDENTS, 25),
    )
    for suffix, predicate in (("", "true"), ("_complete", "COLUMNS(*) IS NOT NULL"))
)
