-- Attempts on goal by the number of completed passes directly before them.
WITH rows AS (
  SELECT DISTINCT player_id, event_name, event_step, event_params FROM single_player_pond
),
matches AS (
  SELECT player_id, json_extract_string(event_params, '$.mid') AS mid, event_step, event_params, event_name,
         lower(trim(event_name, ' ')) AS name,
         coalesce(lower(trim(event_name, ' ')) = 'pass'
                  AND json_extract_string(event_params, '$.pass_result_details[#-1]') = 'COMPLETE', false) AS completed
  FROM rows WHERE json_valid(event_params) AND json_type(event_params, '$.mid') = 'VARCHAR'
),
placed AS (
  SELECT *, row_number() OVER w AS place FROM matches
  WINDOW w AS (PARTITION BY player_id, mid ORDER BY event_step, event_params, event_name NULLS FIRST)
),
chains AS (
  SELECT name, place - 1 - coalesce(max(CASE WHEN NOT completed THEN place END) OVER (
           PARTITION BY player_id, mid ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS chain_length
  FROM placed
)
SELECT chain_length, count(*) AS attempts, count(*) FILTER (name = 'score') AS scores,
       round(100 * count(*) FILTER (name = 'score') / count(*), 2) AS score_pct
FROM chains WHERE name IN ('shot', 'score') GROUP BY chain_length
