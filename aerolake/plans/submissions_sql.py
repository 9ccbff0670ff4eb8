"""Plain SQL statements of submission results, used to cross-check the Spark jobs on DuckDB.

DuckDB's JSON functions type numbers the same way the submission rules do
(1 is an integer, 1.0 a number) and reject trailing text, so parsed
elements and tags can be stated directly.
"""

_ELEMENTS = """
  WITH files AS (SELECT path, content FROM submission_files WHERE json_valid(content)),
  docs AS (
    SELECT path, CASE WHEN json_type(content) = 'ARRAY' THEN CAST(content AS JSON)::JSON[]
                      WHEN json_type(content) = 'OBJECT' THEN [CAST(content AS JSON)] END AS elems
    FROM files)
  SELECT path, CAST(i AS INTEGER) AS pos, elems[i + 1] AS e
  FROM (SELECT *, unnest(range(len(elems))) AS i FROM docs WHERE elems IS NOT NULL) d
"""

_FIELDS = ["registration_number", "transponder_code_hex", "airframe_id", "contributor_uuid", "contributor_name",
           "creation_timestamp", "start_date", "end_date"]

SUBMISSION_RECORDS_SQL = f"""
  SELECT path, pos,
         {", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in _FIELDS)},
         CAST(json_extract(e, '$.tags') AS VARCHAR) AS tags_json
  FROM ({_ELEMENTS}) elements WHERE json_type(e) = 'OBJECT'
"""

_TAG_ROWS = f"""
  WITH recs AS ({SUBMISSION_RECORDS_SQL}),
  objs AS (SELECT path, pos, CAST(tags_json AS JSON) AS tags FROM recs
           WHERE json_type(CAST(tags_json AS JSON)) = 'OBJECT')
  SELECT objs.path, objs.pos, j.id AS key_order, j.key AS tag,
         CASE j.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                     WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE lower(j.type) END AS type,
         CAST(j.value AS VARCHAR) AS value_json
  FROM objs, json_each(objs.tags) AS j
"""

SUBMISSION_TAGS_SQL = f"SELECT path, pos, tag, type, value_json FROM ({_TAG_ROWS}) t"

TAG_REGISTRY_SQL = f"""
  SELECT tag, arg_min(type, {{'p': path, 'i': pos, 'k': key_order}}) AS type FROM ({_TAG_ROWS}) t GROUP BY tag
"""

UNDECLARED_TAGS_SQL = f"""
  SELECT r.tag, r.type, u.uses
  FROM ({TAG_REGISTRY_SQL}) r
  JOIN (SELECT tag, count(*) AS uses FROM ({_TAG_ROWS}) t GROUP BY tag) u ON u.tag = r.tag
  WHERE r.tag NOT IN (SELECT tag FROM declared_tags)
"""

TAG_TYPE_CONFLICTS_SQL = f"""
  WITH registered AS (
    SELECT tag, type FROM declared_tags
    UNION ALL SELECT tag, type FROM ({TAG_REGISTRY_SQL}) r WHERE tag NOT IN (SELECT tag FROM declared_tags))
  SELECT t.path, t.pos, t.tag, g.type AS expected, t.type AS found
  FROM ({_TAG_ROWS}) t JOIN registered g ON g.tag = t.tag
  WHERE t.type <> g.type
"""

# Group key: the first identifier whose key is present ('None' for a JSON null value).
_GROUP_KEY = """CASE
    WHEN json_extract(e, '$.registration_number') IS NOT NULL
      THEN 'reg:' || coalesce(json_extract_string(e, '$.registration_number'), 'None')
    WHEN json_extract(e, '$.transponder_code_hex') IS NOT NULL
      THEN 'icao:' || coalesce(json_extract_string(e, '$.transponder_code_hex'), 'None')
    WHEN json_extract(e, '$.airframe_id') IS NOT NULL
      THEN 'id:' || coalesce(json_extract_string(e, '$.airframe_id'), 'None')
    ELSE '_unknown' END"""

GROUPED_SUBMISSIONS_SQL = f"""
  SELECT {_GROUP_KEY} AS group_key, count(*) AS n, list(path || '#' || pos ORDER BY path, pos) AS members
  FROM ({_ELEMENTS}) elements WHERE json_type(e) = 'OBJECT'
  GROUP BY group_key
"""

SUBMISSION_STATS_SQL = f"""
  SELECT count(*) AS submissions, count(DISTINCT {_GROUP_KEY}) AS identifiers,
         count(DISTINCT coalesce(json_extract_string(e, '$.contributor_uuid'), 'unknown')) AS contributors
  FROM ({_ELEMENTS}) elements WHERE json_type(e) = 'OBJECT'
"""

SUBMISSION_RELEASE_COLUMNS_SQL = f"""
  SELECT creation_timestamp, transponder_code_hex, registration_number, airframe_id, contributor_name,
         end_date, start_date, tags_json AS tags, contributor_uuid
  FROM ({SUBMISSION_RECORDS_SQL}) recs
"""

CONTRIBUTOR_NAMES_SQL = """
  WITH found AS (
    SELECT batch_id, regexp_matches(body, '(?s)### Contributor Name') AS has_heading,
           regexp_replace(regexp_extract(body, '(?s)### Contributor Name(.*?)(\\n###|\\z)', 1),
                          '^\\s+|\\s+$', '', 'g') AS name
    FROM intake_forms)
  SELECT batch_id, CASE WHEN NOT has_heading OR name = '' OR name = '_No response_' THEN NULL ELSE name END
         AS contributor_name
  FROM found
"""

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

INTAKE_PAYLOADS_SQL = f"""
  WITH forms AS (
    SELECT batch_id, body,
           CASE WHEN regexp_matches(body, '(?s)### Submission JSON[ \\t]*\\r?\\n')
                THEN regexp_extract(body, '(?s)### Submission JSON[ \\t]*\\r?\\n(.*?)(\\n###|\\z)', 1) END AS section
    FROM intake_forms),
  att AS (SELECT url, {_STRIP.format(x='content')} AS text FROM attachments),
  sec_links AS (
    SELECT batch_id, l[i + 1] AS url, i AS pos FROM (
      SELECT batch_id, l, unnest(range(len(l))) AS i FROM (
        SELECT batch_id, regexp_extract_all(coalesce(section, ''), '\\[[^\\]\\n]*\\]\\((\\S+?\\.json)\\)', 1) AS l
        FROM forms) a) b),
  body_links AS (
    SELECT batch_id, l[i + 1] AS url, i AS pos FROM (
      SELECT batch_id, l, unnest(range(len(l))) AS i FROM (
        SELECT batch_id, regexp_extract_all(body, '\\[[^\\]\\n]*\\]\\((\\S+?\\.json)\\)', 1) AS l
        FROM forms) a) b),
  spans AS (
    SELECT batch_id, {_STRIP.format(x="regexp_extract(substr(body, i), '^[^\\]}]+[\\]}]')")} AS text, i AS pos FROM (
      SELECT batch_id, body, unnest(range(1, length(body) + 1)) AS i FROM forms) a
    WHERE substr(body, i, 1) IN ('[', '{{')),
  candidates AS (
    SELECT s.batch_id, 0 AS rank, s.pos, 'attachment' AS source, a.text FROM sec_links s JOIN att a ON a.url = s.url
      WHERE json_valid(a.text)
    UNION ALL
    SELECT s.batch_id, 1, s.pos, 'link', a.text FROM body_links s JOIN att a ON a.url = s.url WHERE json_valid(a.text)
    UNION ALL
    SELECT batch_id, 2, 0, 'fenced',
           {_STRIP.format(x="regexp_extract(section, '(?ms)^[ \\t]*```[^\\n]*\\n(.*?)^[ \\t]*```', 1)")}
    FROM forms WHERE regexp_matches(section, '(?ms)^[ \\t]*```[^\\n]*\\n(.*?)^[ \\t]*```')
    UNION ALL
    SELECT batch_id, 3, 0, 'section', text FROM (
      SELECT batch_id, {_STRIP.format(x="substr(section, least(coalesce(nullif(instr(section, '['), 0), 1000000000), coalesce(nullif(instr(section, '{'), 0), 1000000000)))")} AS text
      FROM forms WHERE instr(section, '[') > 0 OR instr(section, '{{') > 0) s
    WHERE json_valid(text)
    UNION ALL
    SELECT batch_id, 4, pos, 'anywhere', text FROM spans WHERE json_valid(text)),
  best AS (SELECT batch_id, min({{'rank': rank, 'pos': pos, 'source': source, 'text': text}}) AS b
           FROM candidates GROUP BY batch_id)
  SELECT f.batch_id, b.b.source AS source, b.b.text AS payload
  FROM intake_forms f LEFT JOIN best b ON b.batch_id = f.batch_id
"""

_ALLOWED = ", ".join(f"'{k}'" for k in _FIELDS + ["tags"])

_ELEMENTS_ALL = """
  WITH files AS (SELECT path, content, json_valid(content) AS ok FROM submission_files),
  docs AS (
    SELECT path, json_type(content) = 'ARRAY' AS is_array,
           CASE WHEN json_type(content) = 'ARRAY' THEN CAST(content AS JSON)::JSON[]
                ELSE [CAST(content AS JSON)] END AS elems
    FROM files WHERE ok AND json_type(content) IN ('ARRAY', 'OBJECT'))
  SELECT path, CASE WHEN is_array THEN CAST(i AS INTEGER) END AS idx, elems[i + 1] AS e
  FROM (SELECT *, unnest(range(len(elems))) AS i FROM docs) d
"""

_TYPE_RULES = "\n    UNION ALL ".join(
    f"SELECT path, idx, '{f}', 'type' FROM el WHERE json_extract(e, '$.{f}') IS NOT NULL "
    f"AND json_type(json_extract(e, '$.{f}')) <> 'VARCHAR'" for f in _FIELDS)


def _str(f: str) -> str:
    return f"(json_type(json_extract(e, '$.{f}')) = 'VARCHAR')"


SUBMISSION_VIOLATIONS_SQL = f"""
  WITH el AS ({_ELEMENTS_ALL}),
  obj AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT'),
  tag_rows AS (
    SELECT obj.path, obj.idx, j.key AS tag, j.type AS jtype, j.value AS v
    FROM obj, json_each(json_extract(obj.e, '$.tags')) AS j
    WHERE json_type(json_extract(obj.e, '$.tags')) = 'OBJECT'),
  typed AS (
    SELECT t.*, d.type AS declared,
           CASE t.jtype WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END AS type,
           CASE WHEN t.jtype = 'ARRAY' THEN json_array_length(t.v)
                WHEN t.jtype = 'OBJECT' THEN len(json_keys(t.v)) END AS size,
           CASE WHEN t.jtype IN ('ARRAY', 'OBJECT')
                THEN EXISTS (SELECT 1 FROM json_each(t.v) x WHERE x.type IN ('ARRAY', 'OBJECT')) ELSE false END
             AS nested
    FROM tag_rows t LEFT JOIN declared_tags d ON d.tag = t.tag)
  SELECT path, NULL::INTEGER AS idx, '' AS field, 'parse' AS rule FROM submission_files WHERE NOT json_valid(content)
  UNION ALL SELECT path, NULL, '', 'not_object' FROM submission_files
    WHERE json_valid(content) AND json_type(content) NOT IN ('ARRAY', 'OBJECT')
  UNION ALL SELECT path, idx, '', 'not_object' FROM el WHERE json_type(e) <> 'OBJECT'
  UNION ALL SELECT obj.path, obj.idx, k, 'unknown_key' FROM obj, unnest(json_keys(obj.e)) AS u(k)
    WHERE k NOT IN ({_ALLOWED})
  UNION ALL SELECT path, idx, '', 'no_identifier' FROM obj
    WHERE json_extract(e, '$.registration_number') IS NULL AND json_extract(e, '$.transponder_code_hex') IS NULL
      AND json_extract(e, '$.airframe_id') IS NULL
  UNION ALL {_TYPE_RULES.replace('FROM el', 'FROM obj')}
  UNION ALL SELECT path, idx, 'registration_number', 'empty' FROM obj
    WHERE {_str('registration_number')} AND json_extract_string(e, '$.registration_number') = ''
  UNION ALL SELECT path, idx, 'airframe_id', 'empty' FROM obj
    WHERE {_str('airframe_id')} AND json_extract_string(e, '$.airframe_id') = ''
  UNION ALL SELECT path, idx, 'transponder_code_hex', 'hex' FROM obj
    WHERE {_str('transponder_code_hex')}
      AND NOT regexp_full_match(json_extract_string(e, '$.transponder_code_hex'), '[0-9A-F]{{6}}')
  UNION ALL SELECT path, idx, 'contributor_name', 'name_length' FROM obj
    WHERE {_str('contributor_name')} AND length(json_extract_string(e, '$.contributor_name')) > 150
  UNION ALL SELECT path, idx, 'start_date', 'date_pattern' FROM obj
    WHERE {_str('start_date')} AND NOT regexp_full_match(json_extract_string(e, '$.start_date'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
  UNION ALL SELECT path, idx, 'end_date', 'date_pattern' FROM obj
    WHERE {_str('end_date')} AND NOT regexp_full_match(json_extract_string(e, '$.end_date'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
  UNION ALL SELECT path, idx, 'tags', 'tags_type' FROM obj
    WHERE json_extract(e, '$.tags') IS NOT NULL AND json_type(json_extract(e, '$.tags')) <> 'OBJECT'
  UNION ALL SELECT path, idx, 'tags.' || tag, 'tag_name' FROM typed
    WHERE NOT regexp_full_match(tag, '[a-z][a-z0-9_]{{0,63}}')
  UNION ALL SELECT path, idx, 'tags.' || tag, 'declared_type' FROM typed
    WHERE declared IS NOT NULL AND NOT (type = declared OR (declared = 'number' AND type = 'integer'))
  UNION ALL SELECT path, idx, 'tags.' || tag, 'tag_value' FROM typed
    WHERE declared IS NULL AND NOT (type IN ('string', 'number', 'integer', 'boolean', 'null')
                                    OR (type IN ('array', 'object') AND size <= 50 AND NOT nested))
"""


def _over_payloads(sql: str) -> str:
    """The same statement over the intake payloads instead of the contributed files."""
    return sql.replace("submission_files", "payload_docs")


BATCH_ROUTING_SQL = f"""
  WITH payloads AS ({INTAKE_PAYLOADS_SQL}),
  payload_docs AS (SELECT CAST(batch_id AS VARCHAR) AS path, payload AS content FROM payloads
                   WHERE payload IS NOT NULL),
  invalid AS (SELECT path, count(*) AS n FROM ({_over_payloads(SUBMISSION_VIOLATIONS_SQL)}) v GROUP BY path),
  registered AS (
    SELECT tag, type FROM declared_tags
    UNION ALL SELECT tag, type FROM ({TAG_REGISTRY_SQL}) r WHERE tag NOT IN (SELECT tag FROM declared_tags)),
  conflicts AS (
    SELECT t.path, count(*) AS n FROM ({_over_payloads(_TAG_ROWS)}) t JOIN registered g ON g.tag = t.tag
    WHERE t.type <> g.type GROUP BY t.path)
  SELECT p.batch_id,
         CASE WHEN p.payload IS NULL OR i.n > 0 OR c.n > 0 THEN 'rejected' ELSE 'accepted' END AS status,
         CASE WHEN p.payload IS NULL THEN 'no_payload' WHEN i.n > 0 THEN 'invalid' WHEN c.n > 0 THEN 'tag_type' END
           AS reason,
         CAST(CASE WHEN p.payload IS NULL THEN 1 WHEN i.n > 0 THEN i.n WHEN c.n > 0 THEN c.n ELSE 0 END AS INTEGER)
           AS errors
  FROM payloads p
  LEFT JOIN invalid i ON i.path = CAST(p.batch_id AS VARCHAR)
  LEFT JOIN conflicts c ON c.path = CAST(p.batch_id AS VARCHAR)
"""

CONTRIBUTOR_UUIDS_SQL = """
  WITH h AS (
    SELECT DISTINCT author_id,
           sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('github:' || CAST(author_id AS VARCHAR))) AS d
    FROM intake_forms),
  v AS (SELECT author_id, d, ((instr('0123456789abcdef', substr(d, 17, 1)) - 1) & 3) | 8 AS variant FROM h)
  SELECT author_id,
         substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
         || substr('0123456789abcdef', variant + 1, 1) || substr(d, 18, 3) || '-' || substr(d, 21, 12)
           AS contributor_uuid
  FROM v
"""

COMMUNITY_TAGS_AS_OF_SQL = f"""
  WITH valid AS (
    SELECT e, path, pos, {_GROUP_KEY} AS group_key, json_extract_string(e, '$.creation_timestamp') AS made
    FROM ({_ELEMENTS}) elements
    WHERE json_type(e) = 'OBJECT' AND coalesce(json_extract_string(e, '$.start_date'), '') <= '2026-03-15'
      AND coalesce(nullif(json_extract_string(e, '$.end_date'), ''), '9999') >= '2026-03-15'),
  claims AS (
    SELECT group_key, t.tag, t.type, t.value_json, count(*) OVER (PARTITION BY group_key, t.tag) AS claims,
           row_number() OVER (PARTITION BY group_key, t.tag
                              ORDER BY made DESC NULLS LAST, path DESC, pos DESC) AS place
    FROM valid JOIN ({SUBMISSION_TAGS_SQL}) t USING (path, pos) WHERE group_key <> '_unknown')
  SELECT group_key, tag, type, value_json, claims FROM claims WHERE place = 1
"""

CONTRIBUTOR_LEADERBOARD_SQL = f"""
  WITH subs AS (
    SELECT path, pos, {_GROUP_KEY} AS group_key, json_extract_string(e, '$.contributor_name') AS name,
           coalesce(json_extract_string(e, '$.contributor_uuid'), 'unknown') AS contributor_uuid,
           json_extract_string(e, '$.creation_timestamp') AS made
    FROM ({_ELEMENTS}) elements WHERE json_type(e) = 'OBJECT'),
  tags AS (SELECT path, pos, count(*) AS tags FROM ({SUBMISSION_TAGS_SQL}) t GROUP BY path, pos)
  SELECT contributor_uuid,
         first(name ORDER BY made DESC NULLS LAST, path DESC, pos DESC) FILTER (WHERE trim(name) <> '') AS contributor_name,
         count(*) AS submissions, count(DISTINCT group_key) FILTER (WHERE group_key <> '_unknown') AS aircraft,
         CAST(coalesce(sum(tags), 0) AS BIGINT) AS tags, rank() OVER (ORDER BY count(*) DESC) AS rank
  FROM subs LEFT JOIN tags USING (path, pos) GROUP BY contributor_uuid
"""
