"""Code lists and vocabularies for the crash tables."""

# Code for "unknown" in three-state flags, whose other values are 0 and 1.
UNKNOWN = 2

# Weekday names, numbered from Sunday = 1.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEKDAY_NUMBERS = {name: number for number, name in enumerate(WEEKDAYS, start=1)}

# Cities in the holiday sheet, and the city whose holidays apply to the crash data.
CITIES = (
    "adelaide",
    "brisbane",
    "canberra",
    "darwin",
    "hobart",
    "melbourne",
    "perth",
    "sydney",
)
HOME_CITY = "melbourne"

# Accident codes.
FATAL_SEVERITY = 1
INTERSECTION_GEOMETRIES = (1, 2, 3, 4)
DAYLIGHT_CONDITIONS = (1, 2)
UNCODED_NODE = 0

# Speed zones above MAX_SPEED_LIMIT are sentinel codes for "other" or "unknown".
# Models only use speed zones below MODEL_SPEED_CEILING.
MAX_SPEED_LIMIT = 130
MODEL_SPEED_CEILING = 120

# Weight of each casualty type in a crash's severity index.
SEVERITY_WEIGHTS = {
    "no_persons_killed": 3,
    "no_persons_inj_2": 2,
    "no_persons_inj_3": 1,
}

# Person codes. Non-motorised road users are pedestrians, cyclists and unknowns.
FATAL_INJURY = 1
DRIVER_ROAD_USER = 2
DRIVER_SEAT = "D"
PEDESTRIAN_SEAT = "NA"
NON_MOTORISED_ROAD_USERS = (1, 6, 9)

# Placeholders for missing values in the person table.
PERSON_PLACEHOLDERS = ("", "NA", "N/A", "NK", "Unknown", "Not Known")

# Belt, restraint and helmet codes.
PROTECTED_CODES = (1, 3, 6)
UNPROTECTED_CODES = (2, 4, 5, 7, 8)

# Vehicle types and road user types, split into enclosed (in a cabin) and exposed.
ENCLOSED_VEHICLE_TYPES = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    15,
    16,
    19,
    27,
    60,
    61,
    62,
    63,
    71,
    72,
)
EXPOSED_VEHICLE_TYPES = (10, 11, 12, 13, 14, 20)
ENCLOSED_ROAD_USERS = ("Passengers",)
EXPOSED_ROAD_USERS = (
    "Bicyclists",
    "E-scooter Rider",
    "Pedestrians",
    "Motorcyclists",
    "Pillion Passengers",
)

# Alternative spellings of body styles.
BODY_STYLE_SYNONYMS = {"OF SHD": "OF/SHD", "SEDAN": "SED"}

# Sentinel values for a missing vehicle type.
MISSING_VEHICLE_TYPE = 18
MISSING_VEHICLE_TYPE_DESC = "Not Applicable"

# Lookups from body style to vehicle type description, and from description to type code.
BODY_STYLE_TO_DESCRIPTION = {
    "P MVR": "Prime Mover (No of Trailers Unknown)",
    "CONVRT": "Prime Mover (No of Trailers Unknown)",
    "WAGON": "Station Wagon",
    "S WAG": "Station Wagon",
    "TRAY": "Utility",
    "TIPPER": "Heavy Vehicle",
    "SKIP C": "Heavy Vehicle",
    "SED": "Car",
}
DESCRIPTION_TO_VEHICLE_TYPE = {
    "Prime Mover (No of Trailers Unknown)": 6,
    "Station Wagon": 2,
    "Utility": 4,
    "Heavy Vehicle": 72,
    "Car": 1,
}

# Model vocabularies, mapping each feature name to its category value in the source data.
CRASH_TYPE_FEATURES = {
    "type_collision_with_vehicle": "Collision with vehicle",
    "type_struck_pedestrian": "Struck Pedestrian",
    "type_struck_animal": "Struck animal",
    "type_fixed_object": "Collision with a fixed object",
    "type_other_object": "collision with some other object",
    "type_overturned": "Vehicle overturned (no collision)",
    "type_fall": "Fall from or in moving vehicle",
    "type_no_collision": "No collision and no object struck",
    "type_other_accident": "Other accident",
}
GEOMETRY_FEATURES = {
    "geom_cross": "Cross intersection",
    "geom_t": "T intersection",
    "geom_y": "Y intersection",
    "geom_multiple": "Multiple intersection",
    "geom_not_at_intersection": "Not at intersection",
    "geom_dead_end": "Dead end",
    "geom_road_closure": "Road closure",
    "geom_private_property": "Private property",
    "geom_unknown": "Unknown",
}
AGE_FEATURES = {
    "age_13_15": "13-15",
    "age_16_17": "16-17",
    "age_18_21": "18-21",
    "age_22_25": "22-25",
    "age_26_29": "26-29",
    "age_30_39": "30-39",
    "age_40_49": "40-49",
    "age_50_59": "50-59",
    "age_60_64": "60-64",
    "age_65_69": "65-69",
    "age_70_plus": "70+",
}
SEX_FEATURES = {"sex_f": "F", "sex_m": "M", "sex_u": "U"}
WEEKDAY_FEATURES = {f"day_{name.lower()}": name for name in WEEKDAYS}
