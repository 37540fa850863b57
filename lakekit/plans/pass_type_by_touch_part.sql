-- Pass rows per (type, touch part), both present.
WITH t AS (
  SELECT CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.type') END AS shot_type,
         CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.touch_part') END AS touch_part
  FROM single_player_pond WHERE event_name = 'pass'
)
SELECT shot_type, touch_part, count(*) AS occurrences
FROM t WHERE shot_type IS NOT NULL AND touch_part IS NOT NULL GROUP BY 1, 2
