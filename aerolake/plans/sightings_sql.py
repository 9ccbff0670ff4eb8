"""Plain SQL statements of the sightings results, used to cross-check the Spark jobs.

They run on DuckDB over the tables registered as views under their names and
state each result the slow, obvious way (NOT EXISTS for dominance).
"""

_IN_RANGE_ROWS = """
  SELECT time, icao, export_day,
         coalesce(CAST(r AS VARCHAR), '') AS r, coalesce(CAST(t AS VARCHAR), '') AS t,
         coalesce(CAST("dbFlags" AS VARCHAR), '') AS "dbFlags", coalesce(CAST("ownOp" AS VARCHAR), '') AS "ownOp",
         coalesce(CAST(year AS VARCHAR), '') AS year, coalesce(CAST("desc" AS VARCHAR), '') AS "desc",
         coalesce(CAST(aircraft_category AS VARCHAR), '') AS aircraft_category
  FROM observations
  WHERE export_day >= DATE '2026-03-01' AND export_day < DATE '2026-03-29'
    AND DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) = export_day
"""

_SIGNATURES = f"""
  SELECT min(time) AS time, icao, r, t, "dbFlags", "ownOp", year, "desc", aircraft_category, export_day,
         count(*) AS n
  FROM ({_IN_RANGE_ROWS}) rows
  GROUP BY icao, export_day, r, t, "dbFlags", "ownOp", year, "desc", aircraft_category
"""

_FILLED = """(CAST(({p}.r <> '') AS INTEGER) + CAST(({p}.t <> '') AS INTEGER) + CAST(({p}."dbFlags" <> '') AS INTEGER)
  + CAST(({p}."ownOp" <> '') AS INTEGER) + CAST(({p}.year <> '') AS INTEGER) + CAST(({p}."desc" <> '') AS INTEGER)
  + CAST(({p}.aircraft_category <> '') AS INTEGER))"""

_UNDOMINATED = f"""
  SELECT * FROM ({_SIGNATURES}) a
  WHERE NOT EXISTS (
    SELECT 1 FROM ({_SIGNATURES}) b
    WHERE b.icao = a.icao AND b.export_day = a.export_day
      AND (a.r = '' OR a.r = b.r) AND (a.t = '' OR a.t = b.t) AND (a."dbFlags" = '' OR a."dbFlags" = b."dbFlags")
      AND (a."ownOp" = '' OR a."ownOp" = b."ownOp") AND (a.year = '' OR a.year = b.year)
      AND (a."desc" = '' OR a."desc" = b."desc") AND (a.aircraft_category = '' OR a.aircraft_category = b.aircraft_category)
      AND {_FILLED.format(p='b')} > {_FILLED.format(p='a')})
"""

DISTINCT_SIGNATURES_SQL = _SIGNATURES

UNDOMINATED_SIGNATURES_SQL = _UNDOMINATED

DAILY_AIRFRAMES_SQL = f"""
  SELECT time, icao, r, t, "dbFlags", "ownOp", year, "desc", aircraft_category
  FROM (
    SELECT *, row_number() OVER (PARTITION BY icao, export_day
      ORDER BY n DESC, time, "dbFlags", "ownOp", year, "desc", aircraft_category, r, t) AS rn
    FROM ({_UNDOMINATED}) u) ranked
  WHERE rn = 1
  ORDER BY time, icao
"""

DAILY_AIRCRAFT_COUNTS_SQL = f"""
  SELECT export_day, count(DISTINCT icao) AS aircraft, count(*) AS points,
         count(DISTINCT CASE WHEN r <> '' THEN icao END) AS registered
  FROM ({_IN_RANGE_ROWS}) rows
  GROUP BY export_day
"""

OBSERVATIONS_IN_RANGE_SQL = """
  SELECT time, icao, export_day, r, t, "dbFlags", "ownOp", year, "desc", aircraft_category
  FROM observations
  WHERE export_day >= DATE '2026-03-01' AND export_day < DATE '2026-03-29'
    AND DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) = export_day
"""

BLANK_FILLED_ATTRIBUTES_SQL = """
  SELECT time, icao, coalesce(CAST(r AS VARCHAR), '') AS r, coalesce(CAST(t AS VARCHAR), '') AS t,
         coalesce(CAST("dbFlags" AS VARCHAR), '') AS "dbFlags", coalesce(CAST("ownOp" AS VARCHAR), '') AS "ownOp",
         coalesce(CAST(year AS VARCHAR), '') AS year, coalesce(CAST("desc" AS VARCHAR), '') AS "desc",
         coalesce(CAST(aircraft_category AS VARCHAR), '') AS aircraft_category
  FROM observations
"""

_DAILY_WITH_DAY = f"""
  SELECT icao, export_day, r, t
  FROM (
    SELECT *, row_number() OVER (PARTITION BY icao, export_day
      ORDER BY n DESC, time, "dbFlags", "ownOp", year, "desc", aircraft_category, r, t) AS rn
    FROM ({_UNDOMINATED}) u) ranked
  WHERE rn = 1
"""

IDENTITY_CHANGES_SQL = f"""
  WITH d AS (
    SELECT icao, export_day, r, t,
           lag(r) OVER (PARTITION BY icao ORDER BY export_day) AS prev_r,
           lag(t) OVER (PARTITION BY icao ORDER BY export_day) AS prev_t
    FROM ({_DAILY_WITH_DAY}) daily)
  SELECT icao, export_day AS day, 'r' AS field, prev_r AS old_value, r AS new_value FROM d
  WHERE prev_r <> '' AND r <> '' AND prev_r <> r
  UNION ALL
  SELECT icao, export_day AS day, 't' AS field, prev_t AS old_value, t AS new_value FROM d
  WHERE prev_t <> '' AND t <> '' AND prev_t <> t
"""

AIRCRAFT_ACTIVITY_SQL = f"""
  SELECT icao, count(*) AS days, min(export_day) AS first_day, max(export_day) AS last_day,
         count(DISTINCT CASE WHEN r <> '' THEN r END) AS registrations,
         count(DISTINCT CASE WHEN t <> '' THEN t END) AS types,
         arg_max(CASE WHEN r <> '' THEN r END, CASE WHEN r <> '' THEN export_day END) AS last_registration
  FROM ({_DAILY_WITH_DAY}) daily
  GROUP BY icao
"""

# Daily sightings of export days up to 2026-03-21 (a history ending that day plus the next day).
DAILY_AIRFRAMES_THROUGH_DAY_SQL = f"""
  SELECT time, icao, r, t, "dbFlags", "ownOp", year, "desc", aircraft_category
  FROM (
    SELECT *, row_number() OVER (PARTITION BY icao, export_day
      ORDER BY n DESC, time, "dbFlags", "ownOp", year, "desc", aircraft_category, r, t) AS rn
    FROM ({_UNDOMINATED}) u) ranked
  WHERE rn = 1 AND export_day <= DATE '2026-03-21'
"""

# Daily sightings joined as of each day to the newest registry row of the same address.
SIGHTINGS_REGISTRY_FUSION_SQL = f"""
  WITH daily AS (
    SELECT icao, export_day AS day, r,
           CASE WHEN contains(icao, '~') THEN NULL ELSE upper(icao) END AS addr
    FROM ({_DAILY_WITH_DAY}) d),
  flat AS (
    SELECT download_date,
           CASE WHEN transponder_code_hex IS NULL OR transponder_code_hex = 'None' THEN ''
                ELSE transponder_code_hex END AS hex,
           CASE WHEN registration_number = 'None' THEN '' ELSE registration_number END AS reg,
           regexp_replace(upper(coalesce(aircraft.manufacturer, '')), '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g') || '|'
           || regexp_replace(upper(coalesce(aircraft.model, '')), '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g') || '|'
           || regexp_replace(upper(coalesce(serial_number, '')), '[^\\p{{L}}\\p{{Nd}}_-]', '', 'g') AS airframe_id,
           CASE WHEN registrant.name IS NULL OR registrant.name = 'None' THEN '' ELSE registrant.name END AS name
    FROM registry_snapshots),
  per_day AS (
    SELECT hex, download_date, min({{'reg': reg, 'airframe': airframe_id, 'name': name}}) AS m
    FROM flat GROUP BY hex, download_date)
  SELECT d.icao, d.day, d.r, p.m.reg AS registration_number, p.m.airframe AS airframe_id,
         p.m.name AS registrant_name,
         CASE WHEN d.r = '' OR p.m.reg IS NULL THEN NULL ELSE d.r = p.m.reg END AS reg_agrees
  FROM daily d ASOF LEFT JOIN per_day p ON d.addr = p.hex AND d.day >= p.download_date
"""

FLIGHT_LOG_SQL = """
  WITH points AS (
    SELECT *, lag(on_ground) OVER along AS ground_before, lag(time) OVER along AS time_before
    FROM observations WINDOW along AS (PARTITION BY icao ORDER BY time, on_ground DESC)),
  numbered AS (
    SELECT *, count(*) FILTER (WHERE ground_before IS DISTINCT FROM false OR time - time_before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY icao ORDER BY time, on_ground DESC) AS flight
    FROM points WHERE NOT on_ground)
  SELECT icao, min(time) AS started, max(time) AS ended, count(DISTINCT time) AS points, max(alt_baro) AS max_altitude,
         coalesce(list_sort(list(DISTINCT trim(aircraft_flight)) FILTER (WHERE trim(aircraft_flight) <> '')), []) AS callsigns
  FROM numbered GROUP BY icao, flight
"""
