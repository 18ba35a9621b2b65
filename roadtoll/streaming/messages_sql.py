"""DuckDB SQL for the expected output of the cleaning stream once all input is processed."""

from roadtoll.plans.preprocessing_sql import CLEANED_ACCIDENT_COLUMNS

STREAM_CLEAN_ACCIDENTS = f"""
SELECT {CLEANED_ACCIDENT_COLUMNS}
FROM (SELECT DISTINCT * EXCLUDE (revised_at, received_at) FROM accident_revision)
"""
