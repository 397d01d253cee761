"""Reference SQL of the table jobs (zoning filter, snapshots, cleaner, slots), for DuckDB."""

# Zoning parcels that carry a zone code.
DROP_UNZONED_SQL = "SELECT * FROM zoning_parcels WHERE ZONE_CMPLT IS NOT NULL AND ZONE_CMPLT <> ''"

# Rows of the newest old API snapshot.
LATEST_API_SNAPSHOT_SQL = "SELECT * FROM api_snapshot_rows WHERE snapshot = (SELECT max(snapshot) FROM api_snapshot_rows)"

# Permit times as UTC wall-clock timestamps, the way Spark returns them.
_UTC_TIMES = "REPLACE (timezone('UTC', applied_at) AS applied_at, timezone('UTC', issued_at) AS issued_at)"

# Permits without fully repeated rows.
CLEAN_DISTINCT_ROWS_SQL = f"SELECT DISTINCT * {_UTC_TIMES} FROM permits"

_PERMIT_COLUMNS = [
    "permit_id", "permit_nbr", "permit_type", "work_description", "status", "applied_at", "issued_at",
    "valuation", "units", "fee_paid", "stories", "address", "zip_code", "latitude", "longitude",
]
_DOUBLE_COLUMNS = {"latitude", "longitude"}


def _filled(c: str) -> str:
    if c in _DOUBLE_COLUMNS:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE 1 END"
    return f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END"


# Permit rows with at least 80 percent of their columns filled.
CLEAN_COMPLETENESS_FILTER_SQL = (
    f"SELECT * {_UTC_TIMES} FROM permits WHERE (" + " + ".join(_filled(c) for c in _PERMIT_COLUMNS)
    + f") / {len(_PERMIT_COLUMNS)} >= 0.8"
)

_TEXT_COLUMNS = ["permit_nbr", "permit_type", "work_description", "status", "valuation", "units", "fee_paid",
                 "address", "zip_code"]

# Permits with missing text replaced by 'unknown'.
_TIME_COLUMNS = ["applied_at", "issued_at"]

CLEAN_FILL_TEXT_SQL = "SELECT " + ", ".join(
    f"COALESCE({c}, 'unknown') AS {c}" if c in _TEXT_COLUMNS
    else f"timezone('UTC', {c}) AS {c}" if c in _TIME_COLUMNS else c
    for c in _PERMIT_COLUMNS
) + " FROM permits"

# Permits with missing numbers replaced by the exact median of their column.
CLEAN_FILL_MEDIAN_SQL = """
SELECT permit_id, permit_nbr, permit_type, work_description, status,
       timezone('UTC', applied_at) AS applied_at, timezone('UTC', issued_at) AS issued_at, valuation, units,
       fee_paid,
       COALESCE(CAST(stories AS DOUBLE), (SELECT quantile_cont(stories, 0.5) FROM permits)) AS stories,
       address, zip_code,
       COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END,
                (SELECT quantile_cont(latitude, 0.5) FROM permits WHERE NOT isnan(latitude))) AS latitude,
       COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END,
                (SELECT quantile_cont(longitude, 0.5) FROM permits WHERE NOT isnan(longitude))) AS longitude
FROM permits
"""

# Zoning parcels and permits stacked by column name.
UNION_SOURCES_SQL = f"SELECT * FROM zoning_parcels UNION ALL BY NAME SELECT * {_UTC_TIMES} FROM permits"

# The reservation slot of every distinct probe date.
NEXT_SATURDAY_SLOT_SQL = """
SELECT probe_date,
       strftime(probe_date + CAST(7 - ((dayofweek(probe_date) + 1) % 7) AS INTEGER), '%Y%m%d') || 'T2100' AS slot
FROM (SELECT DISTINCT CAST(timezone('UTC', requested_at) AS DATE) AS probe_date FROM api_responses)
"""


def _numeric_type(c: str) -> str:
    is_int = f"regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL"
    is_dec = f"regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return (f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 'string' "
            f"WHEN bool_and({is_int}) FILTER (WHERE {c} IS NOT NULL) THEN 'bigint' "
            f"WHEN bool_and({is_dec}) FILTER (WHERE {c} IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type "
            f"FROM permits")


# The numeric type inferred for each permit text column.
CLEAN_INFER_NUMERIC_SQL = " UNION ALL ".join(_numeric_type(c) for c in _TEXT_COLUMNS)

# Whether each permit text column holds only true and false words.
CLEAN_INFER_BOOLEAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COALESCE(bool_and(COALESCE({c} IN ('true', 'false', 'True', 'False'), false)), true) AS is_boolean FROM permits"
    for c in _TEXT_COLUMNS
)

# Permits with standardized names: every name already has the standard form.
CLEAN_COLUMN_NAMES_SQL = f"SELECT * {_UTC_TIMES} FROM permits"
