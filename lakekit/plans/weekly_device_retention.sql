-- Devices active in each week after the week of their first event.
WITH parsed AS (
  SELECT landing_file, arrived_at, line_no, json_extract_string(record, '$.device') AS device,
         json_extract_string(record, '$.kind') AS kind, json_extract_string(record, '$.build') AS build,
         CASE WHEN json_type(record, '$.event_uuid') = 'VARCHAR' THEN json_extract_string(record, '$.event_uuid') END AS event_uuid,
         CASE WHEN json_type(record, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(record, '$.ts') AS DOUBLE) END AS ts_ms
  FROM landing_events WHERE json_valid(record) AND json_type(record) = 'OBJECT'
),
events AS (
  SELECT event_uuid, device, kind, build, make_timestamp(CAST(trunc(ts_ms) AS BIGINT) * 1000) AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY arrived_at, landing_file, line_no) AS rn
        FROM parsed WHERE event_uuid IS NOT NULL)
  WHERE rn = 1 AND device IS NOT NULL AND ts_ms IS NOT NULL
),
weeks AS (SELECT DISTINCT device, CAST(date_trunc('week', ts) AS DATE) AS week FROM events),
cohorts AS (SELECT device, min(week) AS cohort_week FROM weeks GROUP BY device),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, cohort_size, CAST(unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM weeks)) // 7 + 1)) AS INT) AS week_number
  FROM sizes
),
active AS (
  SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_number, count(*) AS n
  FROM weeks JOIN cohorts USING (device) GROUP BY ALL
)
SELECT cohort_week, week_number, cohort_size, coalesce(n, 0) AS active_devices,
       round(100 * coalesce(n, 0) / cohort_size, 2) AS retention_pct
FROM grid LEFT JOIN active USING (cohort_week, week_number)
