"""Plain SQL statements of registry results, used to cross-check the Spark jobs on DuckDB."""

_PART = r"regexp_replace(upper(coalesce({c}, '')), '[^\p{{L}}\p{{Nd}}_-]', '', 'g')"

REGISTRY_AIRFRAME_KEYS_SQL = f"""
  SELECT download_date, registration_number,
         {_PART.format(c='aircraft.manufacturer')} || '|' || {_PART.format(c='aircraft.model')} || '|'
         || {_PART.format(c='serial_number')} AS airframe_id
  FROM registry_snapshots
"""

REGISTRY_DATE_REGRESSIONS_SQL = """
  WITH ordered AS (
    SELECT row_number() OVER () - 1 AS row_number, download_date FROM registry_history),
  paired AS (
    SELECT row_number, lag(download_date) OVER (ORDER BY row_number) AS previous_date, download_date
    FROM ordered)
  SELECT row_number, previous_date, download_date FROM paired WHERE download_date < previous_date
"""

_CELL = "CASE WHEN {c} IS NULL OR {c} = 'None' THEN '' ELSE {c} END"
_FIELDS = [
    ("registrant", "registrant_", ["name", "street", "city", "state", "zip_code", "county", "country", "type"]),
    ("aircraft", "aircraft_", ["manufacturer", "model", "type", "seats"]),
    ("engine", "engine_", ["manufacturer", "model", "type"]),
]
_NESTED = ",\n         ".join(
    f"{_CELL.format(c=f'{s}.{f}')} AS {p}{f}" for s, p, fields in _FIELDS for f in fields)

FLATTEN_REGISTRY_SQL = f"""
  SELECT download_date, {_CELL.format(c='transponder_code_hex')} AS transponder_code_hex,
         {_CELL.format(c='registration_number')} AS registration_number,
         {_PART.format(c='aircraft.manufacturer')} || '|' || {_PART.format(c='aircraft.model')} || '|'
         || {_PART.format(c='serial_number')} AS airframe_id,
         {_CELL.format(c='transponder_code')} AS transponder_code,
         {_CELL.format(c='unique_regulatory_id')} AS unique_regulatory_id,
         {_CELL.format(c='serial_number')} AS serial_number,
         {_CELL.format(c='aircraft_type')} AS aircraft_type_2, {_CELL.format(c='engine_type')} AS engine_type_2,
         {_NESTED},
         {_CELL.format(c='certification.classification')} AS certificate_classification,
         coalesce(CAST(to_json(certification.operations) AS VARCHAR), '') AS certificate_operations
  FROM registry_snapshots
"""

ALIGN_SNAPSHOT_COLUMNS_SQL = f"""
  SELECT strftime(download_date, '%Y-%m-%d') AS download_date, * EXCLUDE (download_date)
  FROM ({FLATTEN_REGISTRY_SQL}) flat
  WHERE download_date = (SELECT max(download_date) FROM registry_snapshots)
"""

REGISTRY_HISTORY_ROUNDTRIP_SQL = "SELECT * FROM registry_history"

REGISTRY_OWNERSHIP_PERIODS_SQL = r"""
  WITH days AS (
    SELECT download_date, row_number() OVER (ORDER BY download_date) AS number
    FROM (SELECT DISTINCT download_date FROM registry_snapshots) d),
  names AS (
    SELECT registration_number, download_date, regexp_replace(registrant.name, '^\s+|\s+$', '', 'g') AS name
    FROM registry_snapshots),
  owners AS (
    SELECT registration_number, download_date, coalesce(min(name) FILTER (WHERE name NOT IN ('', 'None')), '') AS owner
    FROM names GROUP BY registration_number, download_date),
  runs AS (
    SELECT registration_number, owner, min(number) AS first, max(number) AS last
    FROM (SELECT *, number - row_number() OVER (PARTITION BY registration_number, owner ORDER BY number) AS run
          FROM owners JOIN days USING (download_date)) o
    GROUP BY registration_number, owner, run)
  SELECT r.registration_number, r.owner, f.download_date AS from_date, l.download_date AS to_date,
         CASE WHEN r.last = (SELECT max(number) FROM days) THEN NULL WHEN n.first IS NULL THEN 'removed'
              ELSE 'transfer' END AS ended_by
  FROM runs r JOIN days f ON f.number = r.first JOIN days l ON l.number = r.last
  LEFT JOIN runs n ON n.registration_number = r.registration_number AND n.first = r.last + 1
"""
