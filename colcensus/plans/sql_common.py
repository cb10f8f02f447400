"""Common table expressions shared by the DuckDB reference SQL of the jobs.

The reference SQL states each job's result over the base tables (registered as
views under their names) in plain DuckDB, independently of the Spark code, and
the tests compare the two.
"""

# Cleaned lines: one trailing CR dropped, one BOM dropped from each upload's first line.
CLEAN_LINES = """
firsts AS (SELECT upload_id, min(line_no) AS first_line_no FROM upload_lines GROUP BY upload_id),
cr AS (SELECT upload_id, line_no,
              CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
       FROM upload_lines),
clean AS (SELECT cr.upload_id, cr.line_no,
                 CASE WHEN cr.line_no = f.first_line_no AND starts_with(cr.v, chr(65279))
                      THEN substr(cr.v, 2) ELSE cr.v END AS value,
                 cr.line_no = f.first_line_no AS is_first
          FROM cr JOIN firsts f USING (upload_id)),
kinds AS (SELECT upload_id, lower(trim(object_name)) LIKE '%.csv' AS is_delimited FROM uploads)"""

# Delimited uploads: header, data lines and naive comma-split fields.
DELIMITED = CLEAN_LINES + """,
delim AS (SELECT c.* FROM clean c JOIN kinds k USING (upload_id) WHERE k.is_delimited),
hdr AS (SELECT upload_id, value AS header, string_split(value, ',') AS hf,
               len(string_split(value, ',')) AS width FROM delim WHERE is_first),
data AS (SELECT d.upload_id, d.line_no, d.value, string_split(d.value, ',') AS f, h.width, h.hf
         FROM delim d JOIN hdr h USING (upload_id) WHERE d.value <> h.header)"""

# Text uploads' cleaned lines and their tokens.
TEXT_TOKENS = CLEAN_LINES + """,
tlines AS (SELECT c.* FROM clean c JOIN kinds k USING (upload_id) WHERE NOT k.is_delimited),
tokens AS (SELECT upload_id, line_no, unnest(string_split(value, ' ')) AS word FROM tlines)"""

# Devices uploads: delimited uploads whose first five header names are the device columns.
DEVICES = DELIMITED + """,
dev_hdr AS (SELECT * FROM hdr
            WHERE list_transform(hf[1:5], lambda x: lower(x))
                  = ['handle', 'device_id', 'device_type', 'device_os', 'country']),
dev_all AS (SELECT d.upload_id, d.line_no, d.value, string_split(d.value, ',') AS f,
                   d.value <> h.header AS is_data
            FROM delim d JOIN dev_hdr h USING (upload_id))"""

# Current job documents folded from the record writes.
DOCUMENTS = """
docs AS (SELECT job_id,
    arg_max(index_name, version) AS index_name, arg_max(doc_type, version) AS doc_type,
    max(version) AS version, arg_max(written_at, version) AS written_at,
    arg_max(current, version) FILTER (WHERE current IS NOT NULL) AS current,
    arg_max(total, version) FILTER (WHERE total IS NOT NULL) AS total,
    arg_max(status, version) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(start_time, version) FILTER (WHERE start_time IS NOT NULL) AS start_time,
    arg_max(result, version) FILTER (WHERE result IS NOT NULL) AS result
  FROM record_writes GROUP BY job_id)"""

# Current queue state per task from the event log.
TASK_STATES = """
ev AS (SELECT DISTINCT * , CASE event_type WHEN 'task-sent' THEN 0 WHEN 'task-received' THEN 1
          WHEN 'task-started' THEN 2 WHEN 'task-retried' THEN 3 WHEN 'task-succeeded' THEN 4
          WHEN 'task-failed' THEN 5 WHEN 'task-revoked' THEN 6 END AS rk FROM task_events),
decide AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY ts DESC, rk DESC) AS rn FROM ev),
states AS (SELECT task_id, task_name,
    CASE event_type WHEN 'task-sent' THEN 'PENDING' WHEN 'task-received' THEN 'RECEIVED'
      WHEN 'task-started' THEN 'STARTED' WHEN 'task-retried' THEN 'RETRY'
      WHEN 'task-succeeded' THEN 'SUCCESS' WHEN 'task-failed' THEN 'FAILURE'
      WHEN 'task-revoked' THEN 'REVOKED' END AS state,
    CASE WHEN event_type IN ('task-failed', 'task-retried') THEN exception
         WHEN event_type = 'task-succeeded' THEN result END AS info,
    ts AS state_at
  FROM decide WHERE rn = 1)"""

# Web routes: query string and one trailing slash dropped, UUID segments replaced.
ROUTED = """
routed AS (SELECT *, array_to_string(list_transform(string_split(
      CASE WHEN p0 <> '/' AND suffix(p0, '/') THEN left(p0, length(p0) - 1) ELSE p0 END, '/'),
      lambda x: CASE WHEN regexp_full_match(x,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
        THEN '<id>' ELSE x END), '/') AS route
  FROM (SELECT *, split_part(path, '?', 1) AS p0 FROM web_requests)),
polls AS (SELECT *, lower(regexp_extract(p1, '^/(statistics|wordcount)/([^/]+)/status$', 2)) AS job_id,
                 regexp_extract(p1, '^/(statistics|wordcount)/([^/]+)/status$', 1) AS route_kind
  FROM (SELECT *, CASE WHEN p0 <> '/' AND suffix(p0, '/') THEN left(p0, length(p0) - 1) ELSE p0 END AS p1
        FROM (SELECT *, split_part(path, '?', 1) AS p0 FROM web_requests))
  WHERE method = 'GET' AND regexp_matches(p1, '^/(statistics|wordcount)/([^/]+)/status$'))"""

FINALS = """
finals AS (SELECT task_id, min(ts) AS finished_at,
    arg_min(replace(event_type, 'task-', ''),
            (epoch_us(ts), -CASE event_type WHEN 'task-succeeded' THEN 0
                                WHEN 'task-failed' THEN 1 ELSE 2 END)) AS outcome
  FROM task_events WHERE event_type IN ('task-succeeded', 'task-failed', 'task-revoked')
  GROUP BY task_id)"""
