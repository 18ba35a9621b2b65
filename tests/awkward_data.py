"""Generate small synthetic test tables in which most values are edge cases."""

import math
import random
from datetime import date, datetime
from pathlib import Path

from roadtoll import codes
from roadtoll.sources.schemas import CRASH_TABLES, TABLES
from tests.support import make_data_dir

_INTEGERS = [0, 1, 1, 2, 2, 3, 4, 9, -1, 2**31 - 1, -(2**31)]
_TEXT = [
    "x",
    "X",
    " x ",
    "",
    " ",
    "NA",
    "Unknown",
    'a,"b"',
    "line\nbreak",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "路口",
]
_VALUES_BY_TYPE = {
    "int": _INTEGERS,
    "bigint": [0, 1, 2, 3, -5, 2**62],
    "string": _TEXT,
    "double": [0.0, 1.5, -3.25, math.nan, math.inf, -math.inf],
    "boolean": [True, False],
    "date": [
        date(year, month, 1)
        for year in (1500, 2019, 2020, 2021, 2022)
        for month in (1, 3)
    ],
    "timestamp_ntz": [datetime(2024, 1, day) for day in (1, 2, 3)],
}
_ACCIDENT_NUMBERS = [f"C{number}" for number in range(150)] + [
    "",
    "NA",
    "c1",
    "C1 ",
    "\N{AUTOMOBILE}",
    "ｚ",
]
_VALUES_BY_COLUMN = {
    "accident_no": _ACCIDENT_NUMBERS + ["C0"] * 80,
    "vehicle_id": ["A", "A", "A", "B", "B", "a", "NA", ""],
    "accident_time": [
        "0:05:00",
        "09:30:00",
        "9:30:00",
        "23:59:59",
        "24:00:00",
        "9:30",
        "9:30:00\n",
    ],
    "day_week_desc": [*codes.WEEKDAYS, "monday", " Monday"],
    "accident_type_desc": [*codes.CRASH_TYPE_FEATURES.values(), "struck animal"],
    "road_geometry_desc": [*codes.GEOMETRY_FEATURES.values(), ""],
    "speed_zone": [30, 60, 80, 80, 100, 110, 120, 130, 777, 999],
    "no_persons_killed": [0, 0, 0, 1, 1, 2, -1],
    "no_persons": [0, 1, 2, 3, 4, 8, -2],
    "no_of_vehicles": [1, 1, 2, 2, 3, 19],
    "sex": ["M", "M", "F", "F", "U", "m", " "],
    "age_group": [
        "0-4",
        "18-21",
        "18 - 21",
        "70+",
        "70",
        "+7+0",
        "5-",
        "-5",
        "1-2-3",
        "12-May",
        "NK",
    ],
    "helmet_belt_worn": [
        "1",
        " 1",
        "1.0",
        "+3",
        "6e0",
        "2",
        "8.0 ",
        "9",
        "1.5",
        "nan",
        "inf",
        "1d",
        "",
    ],
    "road_user_type_desc": [
        "Drivers",
        "Passengers",
        "passengers",
        "Bicyclists",
        "Not Known",
    ],
    "vehicle_type": [1, 10, 18, 18, 18, 20, 72, 99],
    "vehicle_type_desc": [
        "Not Applicable",
        "Not Applicable",
        "not applicable",
        "Car",
        "Utility",
    ],
    "vehicle_body_style": [
        "SEDAN",
        "SED",
        "sedan",
        "OF SHD",
        "CONVRT",
        "S WAG",
        "SKIP C",
        "TRAY ",
    ],
    "holiday_date": [
        "1/1/2020",
        "01/01/2020",
        "1/3/2021",
        "1/1/1500",
        "29/2/2020",
        "29/2/2021",
        "1/13/2020",
        "1/1/22",
        " 1/1/2022",
        "1/1/2019\n",
        "2019-03-01",
        "NaN",
    ],
}
_NON_NULLABLE_COLUMNS = {
    "accident": {"accident_no"},
    "person": {"accident_no", "person_id"},
    "vehicle": {"accident_no", "vehicle_id"},
    "holiday": set(),
    "accident_revision": {"accident_no", "revised_at", "received_at"},
}
_CSV_FIELDS = [
    "1",
    "-07",
    " +12.00 ",
    "12.",
    "1.5",
    "1e3",
    "2147483648",
    "9" * 19,
    "١",
    "#VALUE!",
    " ",
    "",
    '""',
    "NA",
    '"NaN"',
    " NA",
    "#N/A N/A",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    '"5"',
    "\\",
    "2020-02-29",
    "2021-02-29",
    "2020-2-9",
    " 2020-02-09",
    '"cr\rinside"',
    "é" * 3000,
]


def build(folder: Path) -> str:
    rng = random.Random(7)

    def generate_row(table: str, **overrides) -> dict:
        values = {}
        for field in TABLES[table]:
            choices = _VALUES_BY_COLUMN.get(
                field.name, _VALUES_BY_TYPE[field.dataType.simpleString()]
            )
            is_null = (
                field.name not in _NON_NULLABLE_COLUMNS[table] and rng.random() < 0.015
            )
            values[field.name] = None if is_null else rng.choice(choices)
        return {**values, **overrides}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50

    non_null_overrides = dict.fromkeys(
        [
            "person_id",
            "inj_level_desc",
            "seating_position",
            "licence_state",
            "taken_hospital",
        ],
        "x",
    )
    return make_data_dir(
        folder,
        accident=[
            generate_row("accident", accident_no=number)
            for number in _ACCIDENT_NUMBERS
            if number != "C5"
        ],
        person=add_duplicates(
            [
                generate_row("person", **(non_null_overrides if n % 2 else {}))
                for n in range(1200)
            ]
        ),
        vehicle=add_duplicates([generate_row("vehicle") for _ in range(400)]),
        holiday=add_duplicates([generate_row("holiday") for _ in range(40)]),
        accident_revision=add_duplicates(
            [generate_row("accident_revision", revision_id=n) for n in range(200)]
        ),
        extract_line=_generate_extract_lines(rng),
    )


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    lines = []
    for dataset, schema in {**CRASH_TABLES, "Accident": TABLES["accident"]}.items():
        header = ",".join(schema.names).upper()
        headers = [
            header + "\r",
            "\N{BYTE ORDER MARK}" + header,
            header.lower(),
            None,
            header,
        ]
        for file_number, first_line in enumerate(headers):
            raw_lines = [first_line]
            for _ in range(40 if first_line != header else 0):
                record = ",".join(rng.choices(_CSV_FIELDS, k=len(schema)))
                malformed = [
                    "",
                    record + ",",
                    record[: len(record) // 2],
                    '"' + record,
                    record + 'x"',
                ]
                raw_line = rng.choice([record] * 12 + malformed)
                raw_lines.append(raw_line + rng.choice(["", "\r", "\r", "\r", "\r\r"]))
            lines += (
                {
                    "file_name": f"{file_number}.csv",
                    "dataset": dataset,
                    "line_no": n,
                    "raw_line": raw_line,
                }
                for n, raw_line in enumerate(raw_lines, start=1)
                if raw_line is not None
            )
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
