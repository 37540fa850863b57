-- Per player: passes with an outcome list, completed passes, percentage.
WITH clean AS (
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
)
SELECT player_id, count(*) AS passes, count(*) FILTER (WHERE outcome = 'COMPLETE') AS completed,
       round(CAST(100.0 * count(*) FILTER (WHERE outcome = 'COMPLETE') / count(*) AS DECIMAL(38, 10)), 2)::DOUBLE
         AS completion_pct
FROM passes WHERE n_results > 0 GROUP BY player_id
