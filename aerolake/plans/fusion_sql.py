"""Plain SQL statement of the fused aircraft table, used to cross-check the Spark job on DuckDB."""

from aerolake.plans.registry_sql import FLATTEN_REGISTRY_SQL
from aerolake.plans.sightings_sql import DAILY_AIRFRAMES_SQL
from aerolake.plans.submissions_sql import SUBMISSION_RECORDS_SQL

FUSED_AIRFRAMES_SQL = f"""
  WITH seen AS (
    SELECT upper(icao) AS icao, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, nullif(trim(r), '') AS r, nullif(trim(t), '') AS t,
           row_number() OVER (PARTITION BY upper(icao) ORDER BY CAST(time AT TIME ZONE 'UTC' AS DATE) DESC, time,
                              nullif(trim(r), '') NULLS LAST, nullif(trim(t), '') NULLS LAST) AS place
    FROM ({DAILY_AIRFRAMES_SQL}) d),
  listed AS (
    SELECT upper(transponder_code_hex) AS icao, nullif(trim(registration_number), '') AS registration,
           nullif(trim(registrant_name), '') AS owner,
           row_number() OVER (PARTITION BY upper(transponder_code_hex) ORDER BY nullif(trim(registration_number), '') NULLS LAST,
                              nullif(trim(registrant_name), '') NULLS LAST) AS place
    FROM ({FLATTEN_REGISTRY_SQL}) f WHERE download_date = (SELECT max(download_date) FROM registry_snapshots)),
  claimed AS (
    SELECT upper(transponder_code_hex) AS icao, count(*) AS claims,
           coalesce(list_sort(list(DISTINCT trim(registration_number)) FILTER (WHERE trim(registration_number) <> '')), [])
             AS registrations
    FROM ({SUBMISSION_RECORDS_SQL}) s GROUP BY upper(transponder_code_hex)),
  fused AS (
    SELECT *, list_distinct(list_concat([s.r, l.registration], coalesce(c.registrations, []))) AS known
    FROM (SELECT icao FROM seen UNION SELECT icao FROM listed UNION SELECT icao FROM claimed) a
    LEFT JOIN (SELECT * FROM seen WHERE place = 1) s USING (icao)
    LEFT JOIN (SELECT * FROM listed WHERE place = 1) l USING (icao)
    LEFT JOIN claimed c USING (icao)
    WHERE regexp_full_match(icao, '[0-9A-F]{{6}}'))
  SELECT icao, day AS last_sighted, r AS sighted_registration, t AS sighted_type, registration AS registry_registration,
         owner AS registry_owner, coalesce(claims, 0) AS claims, coalesce(registrations, []) AS claimed_registrations,
         CAST(day IS NOT NULL AS INTEGER) + CAST(icao IN (SELECT icao FROM listed) AS INTEGER)
           + CAST(claims IS NOT NULL AS INTEGER) AS sources,
         CASE WHEN len(known) > 0 THEN len(known) = 1 END AS agree
  FROM fused
"""
