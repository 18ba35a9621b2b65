"""DuckDB SQL equivalent of the accident revision upsert."""

UPSERT_ACCIDENT_REVISIONS = """
SELECT * EXCLUDE (revised_at, received_at)
FROM (FROM accident UNION ALL BY NAME FROM accident_revision)
QUALIFY row_number() OVER (
    PARTITION BY accident_no ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
"""
