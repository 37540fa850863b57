-- Per player and match: event counts by kind and the game clock range.
WITH d AS (
  SELECT player_id, lower(trim(event_name)) AS e, event_params AS j
  FROM (SELECT DISTINCT * FROM single_player_pond)
  WHERE json_valid(event_params) AND json_type(event_params) = 'OBJECT'
),
m AS (
  SELECT player_id, e,
         CASE WHEN json_type(j, '$.mid') = 'VARCHAR' THEN json_extract_string(j, '$.mid') END AS mid,
         CASE WHEN json_type(j, '$.clock_time') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.clock_time') AS BIGINT) END AS clock
  FROM d
)
SELECT player_id, mid, count(*) AS events,
       count(*) FILTER (WHERE e = 'pass') AS passes, count(*) FILTER (WHERE e = 'shot') AS shots,
       count(*) FILTER (WHERE e = 'score') AS scores, min(clock) AS first_clock, max(clock) AS last_clock
FROM m WHERE mid IS NOT NULL GROUP BY 1, 2
