-- Per build over distinct events: opens, crashes, crashes per thousand opens.
WITH good AS (
  SELECT landing_file, arrived_at, line_no, record FROM landing_events
  WHERE json_valid(record) AND json_type(record) = 'OBJECT'
),
parsed AS (
  SELECT landing_file, arrived_at, line_no,
         CASE WHEN json_type(record, '$.event_uuid') = 'VARCHAR' THEN json_extract_string(record, '$.event_uuid') END AS event_uuid,
         CASE WHEN json_type(record, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(record, '$.ts') AS DOUBLE) END AS ts_ms,
         json_extract_string(record, '$.device') AS device,
         json_extract_string(record, '$.kind') AS kind,
         CASE WHEN json_type(record, '$.player_id') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(record, '$.player_id') AS BIGINT) END AS player_id,
         json_extract_string(record, '$.build') AS build,
         CASE WHEN json_type(record, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(record, '$.value') AS DOUBLE) END AS value,
         json_extract_string(record, '$.net.type') AS net_type,
         CASE WHEN json_type(record, '$.net.rtt_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(record, '$.net.rtt_ms') AS DOUBLE) END AS rtt_ms,
         json_extract_string(record, '$.region_code') AS region_code
  FROM good
),
events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY arrived_at, landing_file, line_no) AS rn,
           count(*) OVER (PARTITION BY event_uuid) AS deliveries
    FROM parsed WHERE event_uuid IS NOT NULL)
  WHERE rn = 1
)
SELECT build, count(*) FILTER (WHERE kind = 'app_open') AS opens, count(*) FILTER (WHERE kind = 'crash') AS crashes,
       1000.0 * count(*) FILTER (WHERE kind = 'crash') / nullif(count(*) FILTER (WHERE kind = 'app_open'), 0)
         AS crashes_per_1000
FROM events GROUP BY build
