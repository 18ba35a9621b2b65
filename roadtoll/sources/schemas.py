"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCIDENT = _schema(
    accident_no=_TEXT,
    accident_date=DateType(),
    accident_time=_TEXT,
    accident_type=_INT,
    accident_type_desc=_TEXT,
    day_of_week=_INT,
    day_week_desc=_TEXT,
    dca_code=_INT,
    dca_desc=_TEXT,
    light_condition=_INT,
    node_id=_LONG,
    no_of_vehicles=_INT,
    no_persons_killed=_INT,
    no_persons_inj_2=_INT,
    no_persons_inj_3=_INT,
    no_persons_not_inj=_INT,
    no_persons=_INT,
    police_attend=_INT,
    road_geometry=_INT,
    road_geometry_desc=_TEXT,
    severity=_INT,
    speed_zone=_INT,
    rma=_TEXT,
)

PERSON = _schema(
    accident_no=_TEXT,
    person_id=_TEXT,
    vehicle_id=_TEXT,
    sex=_TEXT,
    age_group=_TEXT,
    inj_level=_INT,
    inj_level_desc=_TEXT,
    seating_position=_TEXT,
    helmet_belt_worn=_TEXT,
    road_user_type=_INT,
    road_user_type_desc=_TEXT,
    licence_state=_TEXT,
    taken_hospital=_TEXT,
    ejected_code=_INT,
)

VEHICLE = _schema(
    accident_no=_TEXT,
    vehicle_id=_TEXT,
    vehicle_year_manuf=_INT,
    vehicle_dca_code=_INT,
    initial_direction=_TEXT,
    road_surface_type=_INT,
    road_surface_type_desc=_TEXT,
    reg_state=_TEXT,
    vehicle_body_style=_TEXT,
    vehicle_make=_TEXT,
    vehicle_model=_TEXT,
    vehicle_power=DoubleType(),
    vehicle_type=_INT,
    vehicle_type_desc=_TEXT,
    vehicle_weight=_INT,
    construction_type=_TEXT,
    fuel_type=_TEXT,
    no_of_wheels=_INT,
    no_of_cylinders=_INT,
    seating_capacity=_INT,
    tare_weight=_INT,
    total_no_occupants=_INT,
    carry_capacity=_INT,
    cubic_capacity=_INT,
    final_direction=_TEXT,
    driver_intent=_INT,
    vehicle_movement=_INT,
    trailer_type=_TEXT,
    vehicle_colour_1=_TEXT,
    vehicle_colour_2=_TEXT,
    caught_fire=_INT,
    initial_impact=_TEXT,
    lamps=_INT,
    level_of_damage=_INT,
    towed_away_flag=_INT,
    traffic_control=_INT,
    traffic_control_desc=_TEXT,
)

HOLIDAY = _schema(
    holiday_date=_TEXT,
    holiday_year=_INT,
    holiday_month=_TEXT,
    holiday_day=_TEXT,
    dow=_TEXT,
    holiday_name=_TEXT,
    adelaide=_INT,
    brisbane=_INT,
    canberra=_INT,
    darwin=_INT,
    hobart=_INT,
    melbourne=_INT,
    perth=_INT,
    sydney=_INT,
    city_count=_INT,
    national_holiday=BooleanType(),
)

# A message that upserts one full accident record.
ACCIDENT_REVISION = _schema(
    revision_id=_LONG,
    revised_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    **{field.name: field.dataType for field in ACCIDENT},
)

# One line of a raw CSV extract. The header is line 1.
EXTRACT_LINE = _schema(
    line_id=_LONG, file_name=_TEXT, dataset=_TEXT, line_no=_INT, raw_line=_TEXT
)

# The tables that arrive as CSV extracts.
CRASH_TABLES = {"accident": ACCIDENT, "person": PERSON, "vehicle": VEHICLE}

TABLES = {
    **CRASH_TABLES,
    "holiday": HOLIDAY,
    "accident_revision": ACCIDENT_REVISION,
    "extract_line": EXTRACT_LINE,
}
