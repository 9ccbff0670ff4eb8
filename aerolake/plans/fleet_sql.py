"""Plain SQL statements of fleet results, used to cross-check the Spark jobs on DuckDB."""

# Report label of a type name: first-occurrence rewrites in order, then trimmed; missing is 'Unknown'.
_LABEL = """CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE trim(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    {c}, 'AIRBUS ', ''), 'BOEING ', ''), ' \\(WINGLETS\\) PASSENGER/BBJ1', ''),
    ' \\(WINGLETS\\) PASSENGER/BBJ2', ''), ' \\(WINGLETS\\) PASSENGER/BBJ3', ''),
    '/200 ER', '-200ER'), '-200/200 ER', '-200ER')) END"""

TYPE_LABELS_SQL = f"""
  SELECT full_name, {_LABEL.format(c='full_name')} AS label
  FROM (SELECT DISTINCT aircraft_type.full_name AS full_name FROM fleet_catalog) names
"""

FLEET_BY_TYPE_SQL = f"""
  WITH counts AS (
    SELECT airline_code, {_LABEL.format(c='aircraft_type.full_name')} AS label, count(*) AS aircraft
    FROM fleet_catalog GROUP BY ALL)
  SELECT airline_code, label, aircraft, sum(aircraft) OVER (PARTITION BY airline_code) AS airline_total,
         row_number() OVER (PARTITION BY airline_code ORDER BY aircraft DESC, label) AS rank
  FROM counts
"""

_PCT = "CASE WHEN {t} = 0 THEN 0 ELSE CAST(floor(CAST({c} AS DOUBLE) / {t} * 100 + 0.5) AS INTEGER) END"

WIFI_SUMMARY_SQL = f"""
  WITH tiers AS (
    SELECT airline_code, CASE WHEN connectivity.wifi IS NULL OR connectivity.wifi = '' THEN 'none'
                              ELSE connectivity.wifi END AS tier
    FROM fleet_catalog),
  per AS (
    SELECT airline_code, count(*) AS total, count(*) FILTER (WHERE tier = 'none') AS none,
           count(*) FILTER (WHERE tier = 'low-speed') AS low_speed,
           count(*) FILTER (WHERE tier = 'high-speed') AS high_speed
    FROM tiers GROUP BY airline_code
    UNION ALL
    SELECT 'ALL', count(*), count(*) FILTER (WHERE tier = 'none'), count(*) FILTER (WHERE tier = 'low-speed'),
           count(*) FILTER (WHERE tier = 'high-speed')
    FROM tiers)
  SELECT airline_code, total, none, low_speed, high_speed, low_speed + high_speed AS wifi,
         {_PCT.format(c='low_speed + high_speed', t='total')} AS wifi_pct,
         {_PCT.format(c='high_speed', t='total')} AS high_speed_pct,
         {_PCT.format(c='none', t='total')} AS none_pct
  FROM per
"""

CATALOG_SEARCH_SQL = """
  SELECT airline_code, registration, aircraft_type.full_name AS full_name, connectivity.wifi AS wifi
  FROM fleet_catalog
  WHERE connectivity.wifi = 'high-speed' AND contains(aircraft_type.full_name, '777')
"""

FLIGHT_RECORDS_SQL = """
  SELECT airline, fetch_date, page_number, CAST(i AS INTEGER) AS idx, fetched_at,
         operationalFlights[i + 1].id AS flight_id,
         operationalFlights[i + 1].flightLegs[1].aircraft.registration AS registration,
         CAST(coalesce(len(operationalFlights[i + 1].flightLegs), 0) AS INTEGER) AS leg_count
  FROM (SELECT *, unnest(range(len(operationalFlights))) AS i FROM flight_pages
        WHERE operationalFlights IS NOT NULL) pages
"""

# The owning airline's aircraft of each flight's first leg, pages fetched twice counted once.
_SEEN = """
  WITH pages AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY airline, fetch_date, page_number ORDER BY fetched_at DESC) AS rn
      FROM flight_pages) p WHERE rn = 1),
  flights AS (
    SELECT airline, fetch_date, CAST(page_number * 100 + i AS INTEGER) AS position,
           operationalFlights[i + 1].flightLegs[1].aircraft AS a
    FROM (SELECT *, unnest(range(len(operationalFlights))) AS i FROM pages
          WHERE operationalFlights IS NOT NULL) f)
  SELECT airline, fetch_date, nullif(a.registration, '') AS registration, nullif(a.typeCode, '') AS "typeCode",
         nullif(a.typeName, '') AS "typeName", nullif(a.subFleetCodeId, '') AS "subFleetCode",
         nullif(a.wifiEnabled, '') AS "wifiEnabled", nullif(a.highSpeedWifi, '') AS "highSpeedWifi",
         nullif(a.satelliteConnectivityOnBoard, '') AS "satelliteConnectivity",
         nullif(a.physicalPaxConfiguration, '') AS "physicalPaxConfiguration", position
  FROM flights
  WHERE nullif(a.registration, '') IS NOT NULL AND a.ownerAirlineCode = airline
"""

FLEET_AIRCRAFT_SEEN_SQL = _SEEN

_LATEST = f"""
  SELECT airline, fetch_date, registration,
         arg_max({{'typeCode': "typeCode", 'typeName': "typeName", 'subFleetCode': "subFleetCode",
                  'wifiEnabled': "wifiEnabled", 'highSpeedWifi': "highSpeedWifi",
                  'satelliteConnectivity': "satelliteConnectivity",
                  'physicalPaxConfiguration': "physicalPaxConfiguration"}}, position) AS last,
         count(*) AS flights
  FROM ({_SEEN}) seen
  GROUP BY airline, fetch_date, registration
"""

LATEST_AIRCRAFT_PER_DAY_SQL = f"""
  SELECT airline, fetch_date, registration, last."typeCode", last."typeName", last."subFleetCode",
         last."wifiEnabled", last."highSpeedWifi", last."satelliteConnectivity", last."physicalPaxConfiguration",
         flights
  FROM ({_LATEST}) latest
"""

CONNECTIVITY_TIERS_SQL = f"""
  SELECT airline, fetch_date, registration,
         CASE WHEN last."wifiEnabled" IS NOT DISTINCT FROM 'Y' AND last."highSpeedWifi" IS NOT DISTINCT FROM 'Y'
              THEN 'high-speed' WHEN last."wifiEnabled" IS NOT DISTINCT FROM 'Y' THEN 'low-speed' ELSE 'none' END
           AS wifi,
         CASE WHEN last."highSpeedWifi" IS NOT DISTINCT FROM 'Y' THEN 'Starlink' END AS wifi_provider,
         last."satelliteConnectivity" IS NOT DISTINCT FROM 'Y' AS satellite
  FROM ({_LATEST}) latest
"""

_CLASS_SUM = ("CAST(coalesce(list_sum(list_transform(list_filter(toks, lambda x: x[1] IN ({letters})), "
              "lambda x: CAST(x[2:] AS INTEGER))), 0) AS INTEGER)")

CABIN_SEAT_COUNTS_SQL = f"""
  WITH layouts AS (
    SELECT DISTINCT last."physicalPaxConfiguration" AS layout FROM ({_LATEST}) latest),
  tokens AS (
    SELECT layout, regexp_extract_all(coalesce(layout, ''), '[PFJCWSYM]\\d{{2,3}}') AS toks FROM layouts),
  seats AS (
    SELECT layout, {_CLASS_SUM.format(letters="'P', 'F'")} AS first,
           {_CLASS_SUM.format(letters="'J', 'C'")} AS business,
           {_CLASS_SUM.format(letters="'W', 'S'")} AS premium_economy,
           {_CLASS_SUM.format(letters="'Y', 'M'")} AS economy
    FROM tokens)
  SELECT layout, first, business, premium_economy, economy,
         nullif(first + business + premium_economy + economy, 0) AS total
  FROM seats
"""

AIRCRAFT_TYPE_PARTS_SQL = f"""
  SELECT type_name,
         CASE WHEN contains(upper(type_name), 'AIRBUS') THEN 'Airbus'
              WHEN contains(upper(type_name), 'BOEING') THEN 'Boeing'
              WHEN contains(upper(type_name), 'EMBRAER') THEN 'Embraer' END AS manufacturer,
         CASE WHEN regexp_extract(type_name, 'A(\\d{{3}})|(\\d{{3}})', 1) <> ''
                THEN 'A' || regexp_extract(type_name, 'A(\\d{{3}})|(\\d{{3}})', 1)
              ELSE nullif(regexp_extract(type_name, 'A(\\d{{3}})|(\\d{{3}})', 2), '') END AS model,
         nullif(regexp_extract(type_name, '-(\\d+)', 1), '') AS variant
  FROM (SELECT DISTINCT "typeName" AS type_name FROM ({_SEEN}) seen) names
"""

STALE_AIRCRAFT_SQL = f"""
  SELECT c.airline_code, c.registration, c.tracking.last_seen AS last_seen
  FROM fleet_catalog c
  WHERE NOT EXISTS (SELECT 1 FROM ({_LATEST}) t WHERE t.fetch_date = DATE '2026-03-01'
                    AND t.airline = c.airline_code AND t.registration = c.registration)
    AND (c.tracking.last_seen IS NULL OR c.tracking.last_seen < DATE '2026-03-01' - INTERVAL 30 DAY)
"""

# The day's records of 2026-03-01 with their tracked values, as the daily jobs compare them.
_TODAY = f"""
  SELECT airline AS airline_code, registration,
         CASE WHEN last."wifiEnabled" IS NOT DISTINCT FROM 'Y' AND last."highSpeedWifi" IS NOT DISTINCT FROM 'Y'
              THEN 'high-speed' WHEN last."wifiEnabled" IS NOT DISTINCT FROM 'Y' THEN 'low-speed' ELSE 'none' END
           AS wifi,
         CASE WHEN last."highSpeedWifi" IS NOT DISTINCT FROM 'Y' THEN 'Starlink' END AS wifi_provider,
         last."physicalPaxConfiguration" AS layout, last."subFleetCode" AS sub_fleet
  FROM ({_LATEST}) latest
  WHERE fetch_date = DATE '2026-03-01'
"""

_TRACKED = """
  SELECT t.airline_code, t.registration, c.registration IS NOT NULL AS known,
         [{'p': 'connectivity.wifi', 'o': c.connectivity.wifi, 'n': t.wifi},
          {'p': 'connectivity.wifi_provider', 'o': c.connectivity.wifi_provider, 'n': t.wifi_provider},
          {'p': 'cabin.physical_configuration', 'o': c.cabin.physical_configuration, 'n': t.layout},
          {'p': 'operator.sub_fleet_code', 'o': c.operator.sub_fleet_code, 'n': t.sub_fleet}] AS props
  FROM ({today}) t LEFT JOIN fleet_catalog c
    ON c.airline_code = t.airline_code AND c.registration = t.registration
"""

FLEET_DRY_RUN_SQL = f"""
  WITH tracked AS ({_TRACKED.replace("{today}", _TODAY)}),
  counted AS (
    SELECT airline_code, registration, known,
           len(list_filter(props, lambda x: x.o IS DISTINCT FROM x.n)) AS n
    FROM tracked)
  SELECT airline_code, registration,
         CASE WHEN NOT known THEN 'new' WHEN n > 0 THEN 'updated' ELSE 'seen' END AS status,
         CAST(CASE WHEN NOT known THEN 0 ELSE n END AS INTEGER) AS changes
  FROM counted
"""

FLEET_CHANGES_SQL = f"""
  WITH tracked AS ({_TRACKED.replace("{today}", _TODAY)}),
  props AS (SELECT airline_code, registration, unnest(props) AS x FROM tracked WHERE known)
  SELECT airline_code, registration, x.p AS property, x.o AS old_value, x.n AS new_value,
         '2026-03-02T00:00:00.000Z' AS timestamp, 'airline_api' AS source
  FROM props
  WHERE x.o IS DISTINCT FROM x.n
"""

# Publication order: type code (missing as '') then registration, by Unicode root collation.
_ORDER = "icu_sort_key(coalesce({p}aircraft_type.iata_code, ''), 'und'), icu_sort_key({p}registration, 'und')"

SORTED_CATALOG_SQL = f"""
  SELECT airline_code, registration,
         CAST(row_number() OVER (PARTITION BY airline_code ORDER BY {_ORDER.format(p='')}) AS INTEGER) AS rank
  FROM fleet_catalog
"""

FLEET_BY_CONFIG_SQL = f"""
  WITH rows AS (
    SELECT airline_code, {_LABEL.format(c='aircraft_type.full_name')} AS label,
           CASE WHEN cabin.physical_configuration IS NULL OR cabin.physical_configuration = '' THEN '-'
                ELSE cabin.physical_configuration END AS layout, *
    FROM fleet_catalog)
  SELECT airline_code, label, layout,
         CAST(coalesce(first(cabin.total_seats ORDER BY {_ORDER.format(p='')}), 0) AS INTEGER) AS seats,
         count(*) AS aircraft, count(*) FILTER (WHERE connectivity.wifi = 'high-speed') AS high_speed,
         {_PCT.format(c="count(*) FILTER (WHERE connectivity.wifi = 'high-speed')", t='count(*)')} AS high_speed_pct
  FROM rows
  GROUP BY airline_code, label, layout
"""

STALE_PREVIEW_SQL = f"""
  WITH stale AS ({STALE_AIRCRAFT_SQL}),
  ranked AS (
    SELECT s.airline_code, s.registration,
           row_number() OVER (PARTITION BY s.airline_code ORDER BY {_ORDER.format(p='c.')}) AS rank,
           count(*) OVER (PARTITION BY s.airline_code) AS total
    FROM stale s JOIN fleet_catalog c ON c.airline_code = s.airline_code AND c.registration = s.registration)
  SELECT airline_code, CAST(rank AS INTEGER) AS rank, registration, greatest(total - least(total, 5), 0) AS remaining
  FROM ranked WHERE rank <= 5
"""

UPDATE_SUMMARY_SQL = f"""
  WITH labels AS ({FLEET_DRY_RUN_SQL}),
  by_status AS (
    SELECT airline_code, count(*) FILTER (WHERE status = 'new') AS new,
           count(*) FILTER (WHERE status = 'updated') AS updated, count(*) FILTER (WHERE status = 'seen') AS seen
    FROM labels GROUP BY airline_code),
  changes AS (SELECT airline_code, count(*) AS changes FROM ({FLEET_CHANGES_SQL}) c GROUP BY airline_code),
  sizes AS (
    SELECT airline_code, sum(n) AS catalog_size FROM (
      SELECT airline_code, count(*) AS n FROM fleet_catalog GROUP BY airline_code
      UNION ALL SELECT airline_code, new FROM by_status) s GROUP BY airline_code)
  SELECT coalesce(s.airline_code, b.airline_code) AS airline_code, coalesce(b.new, 0) AS new,
         coalesce(b.updated, 0) AS updated, coalesce(b.seen, 0) AS seen, coalesce(c.changes, 0) AS changes,
         CAST(coalesce(s.catalog_size, 0) AS BIGINT) AS catalog_size
  FROM sizes s FULL JOIN by_status b ON s.airline_code = b.airline_code
  LEFT JOIN changes c ON c.airline_code = coalesce(s.airline_code, b.airline_code)
"""

CATALOG_DOCUMENTS_SCAN_SQL = """
  SELECT airline_code, registration, status, tracking.last_seen AS last_seen,
         CAST(len(history) AS INTEGER) AS history_entries
  FROM fleet_catalog
"""

FLEET_CATALOG_EXPORT_SQL = f"""
  SELECT airline_code, CAST(count(*) AS INTEGER) AS aircraft_count,
         list(registration ORDER BY {_ORDER.format(p='')}) AS registrations,
         CAST(sum(len(history)) AS BIGINT) AS history_entries
  FROM fleet_catalog GROUP BY airline_code
"""

FLEET_CHANGE_LOG_SQL = f"""
  WITH existing AS (
    SELECT airline_code, registration, unnest(history) AS h FROM fleet_catalog),
  fresh AS ({FLEET_CHANGES_SQL})
  SELECT airline_code, registration, h.property, h.old_value, h.new_value, h.timestamp, h.source FROM existing
  UNION ALL
  SELECT f.airline_code, f.registration, f.property, f.old_value, f.new_value, f.timestamp, f.source
  FROM fresh f JOIN fleet_catalog c ON c.airline_code = f.airline_code AND c.registration = f.registration
  WHERE NOT list_contains(list_transform(c.history, lambda h: [h.timestamp, h.property, h.old_value, h.new_value]),
                          [f.timestamp, f.property, f.old_value, f.new_value])
"""

CATALOG_VIOLATIONS_SQL = """
  WITH base AS (SELECT * FROM fleet_catalog),
  checks AS (
    SELECT airline_code, registration, 'registration' AS field, 'required' AS rule FROM base WHERE registration IS NULL
    UNION ALL SELECT airline_code, registration, 'airline_code', 'required' FROM base WHERE airline_code IS NULL
    UNION ALL SELECT airline_code, registration, 'airline_name', 'required' FROM base WHERE airline_name IS NULL
    UNION ALL SELECT airline_code, registration, 'airline_code', 'pattern' FROM base
      WHERE airline_code IS NOT NULL AND NOT regexp_full_match(airline_code, '[A-Z0-9]{2}')
    UNION ALL SELECT airline_code, registration, 'status', 'enum' FROM base
      WHERE status IS NULL OR status NOT IN ('active', 'stored', 'maintenance', 'retired')
    UNION ALL SELECT airline_code, registration, 'connectivity.wifi', 'enum' FROM base
      WHERE connectivity.wifi IS NOT NULL AND connectivity.wifi NOT IN ('none', 'low-speed', 'high-speed')
    UNION ALL SELECT airline_code, registration, 'cabin.total_seats', 'minimum' FROM base WHERE cabin.total_seats < 0
    UNION ALL SELECT airline_code, registration, 'cabin.classes.first', 'minimum' FROM base WHERE cabin.classes.first < 0
    UNION ALL SELECT airline_code, registration, 'cabin.classes.business', 'minimum' FROM base
      WHERE cabin.classes.business < 0
    UNION ALL SELECT airline_code, registration, 'cabin.classes.premium_economy', 'minimum' FROM base
      WHERE cabin.classes.premium_economy < 0
    UNION ALL SELECT airline_code, registration, 'cabin.classes.economy', 'minimum' FROM base
      WHERE cabin.classes.economy < 0
    UNION ALL SELECT airline_code, registration, 'tracking.total_flights', 'minimum' FROM base
      WHERE tracking.total_flights < 0),
  entries AS (SELECT airline_code, registration, unnest(history) AS h FROM base)
  SELECT * FROM checks
  UNION ALL SELECT airline_code, registration, 'history.timestamp', 'required' FROM entries WHERE h.timestamp IS NULL
  UNION ALL SELECT airline_code, registration, 'history.property', 'required' FROM entries WHERE h.property IS NULL
  UNION ALL SELECT airline_code, registration, 'history.source', 'enum' FROM entries
    WHERE h.source IS NOT NULL
      AND h.source NOT IN ('flight_api', 'airline_api', 'manual', 'planespotters', 'community')
"""

FLEET_REPORT_SQL = f"""
  WITH by_type AS ({FLEET_BY_TYPE_SQL}),
  by_config AS ({FLEET_BY_CONFIG_SQL}),
  wifi AS ({WIFI_SUMMARY_SQL}),
  types AS (
    SELECT airline_code, count(*) AS types, max(CASE WHEN rank = 1 THEN label END) AS top_label
    FROM by_type GROUP BY airline_code
    UNION ALL SELECT 'ALL', count(DISTINCT label), NULL FROM by_type),
  configs AS (
    SELECT airline_code, count(*) AS configs FROM by_config GROUP BY airline_code
    UNION ALL SELECT 'ALL', count(*) FROM by_config)
  SELECT w.airline_code, w.total AS aircraft, coalesce(t.types, 0) AS types, coalesce(c.configs, 0) AS configs,
         w.wifi_pct, w.high_speed_pct, t.top_label
  FROM wifi w LEFT JOIN types t ON t.airline_code = w.airline_code
  LEFT JOIN configs c ON c.airline_code = w.airline_code
"""

FLEET_WIFI_ROLLOUT_SQL = f"""
  WITH days AS (SELECT DISTINCT fetch_date FROM flight_pages),
  states AS (
    SELECT airline_code, registration, DATE '0001-01-01' AS since, connectivity.wifi AS wifi FROM fleet_catalog
    UNION ALL
    SELECT t.airline, t.registration, t.fetch_date, t.wifi
    FROM ({CONNECTIVITY_TIERS_SQL}) t
    LEFT JOIN fleet_catalog c ON c.airline_code = t.airline AND c.registration = t.registration
    WHERE c.tracking.last_seen IS NULL OR t.fetch_date > c.tracking.last_seen),
  fleet AS (
    SELECT d.fetch_date, s.airline_code, s.registration, arg_max({{'wifi': s.wifi}}, s.since).wifi AS wifi,
           arg_max({{'wifi': s.wifi}}, s.since) FILTER (WHERE s.since < d.fetch_date) AS before
    FROM days d JOIN states s ON s.since <= d.fetch_date GROUP BY d.fetch_date, s.airline_code, s.registration)
  SELECT airline_code, fetch_date, count(*) AS aircraft, count(*) FILTER (WHERE wifi = 'low-speed') AS low_speed,
         count(*) FILTER (WHERE wifi = 'high-speed') AS high_speed,
         {_PCT.format(c="count(*) FILTER (WHERE wifi = 'high-speed')", t="count(*)")} AS high_speed_pct,
         count(*) FILTER (WHERE wifi = 'high-speed' AND before IS NOT NULL
                          AND before.wifi IS DISTINCT FROM 'high-speed') AS upgraded
  FROM fleet GROUP BY airline_code, fetch_date
"""
