-- Per upper-cased pass type: passes and start-to-target distance statistics.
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
),
loc AS (
  SELECT upper(json_extract_string(j, '$.type')) AS pass_type,
         CASE WHEN json_type(j, '$.start_loc') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.start_loc') AS DOUBLE[]) END AS s,
         CASE WHEN json_type(j, '$.target_loc') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.target_loc') AS DOUBLE[]) END AS t
  FROM passes
),
d AS (
  SELECT pass_type, sqrt(pow(t[1] - s[1], 2) + pow(t[2] - s[2], 2) + pow(t[3] - s[3], 2)) AS dist
  FROM loc WHERE len(s) = 3 AND len(t) = 3
)
SELECT pass_type, count(*) AS passes, avg(dist) AS avg_distance, max(dist) AS max_distance FROM d GROUP BY 1
