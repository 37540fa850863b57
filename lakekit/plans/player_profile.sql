-- Per player: matches, passes and scores from telemetry; spending, crashes and last activity from client events.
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
),
clean AS (
  SELECT player_id, event_name, event_step, event_params,
         CASE WHEN json_valid(event_params) THEN event_params END AS j
  FROM (SELECT DISTINCT * FROM single_player_pond)
  WHERE lower(trim(event_name)) = 'pass'
),
passes AS (
  SELECT *,
         json_array_length(j, '$.pass_result_details') AS n_results,
         CASE WHEN json_type(j, '$.pass_result_details') = 'ARRAY'
              THEN json_extract_string(j, '$.pass_result_details[#-1]') END AS outcome
  FROM clean
),
play AS (
  SELECT player_id,
         count(DISTINCT CASE WHEN json_valid(event_params) AND json_type(event_params) = 'OBJECT'
                              AND json_type(event_params, '$.mid') = 'VARCHAR'
                        THEN json_extract_string(event_params, '$.mid') END) AS matches,
         count(*) FILTER (WHERE lower(trim(event_name)) = 'score') AS scores
  FROM (SELECT DISTINCT * FROM single_player_pond) GROUP BY 1
),
passed AS (
  SELECT player_id, count(*) AS passes, count(*) FILTER (WHERE outcome = 'COMPLETE') AS completed
  FROM passes WHERE n_results > 0 GROUP BY 1
),
client AS (
  SELECT player_id, count(*) FILTER (WHERE kind = 'purchase') AS purchases, sum(value) FILTER (WHERE kind = 'purchase') AS revenue,
         count(*) FILTER (WHERE kind = 'crash') AS crashes, make_timestamp(CAST(trunc(max(ts_ms)) AS BIGINT) * 1000) AS last_seen
  FROM events WHERE player_id IS NOT NULL GROUP BY 1
)
SELECT player_id, coalesce(matches, 0), coalesce(passes, 0), coalesce(completed, 0), coalesce(scores, 0),
       coalesce(purchases, 0), coalesce(revenue, 0), coalesce(crashes, 0), last_seen
FROM play LEFT JOIN passed USING (player_id) FULL JOIN client USING (player_id)
