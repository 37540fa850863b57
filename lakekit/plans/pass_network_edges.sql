-- Completed passes per (passer, receiver) character pair.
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
e AS (
  SELECT CASE WHEN json_type(j, '$.passer_char') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.passer_char') AS BIGINT) END AS passer_char,
         CASE WHEN json_type(j, '$.receiver_char') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.receiver_char') AS BIGINT) END AS receiver_char
  FROM passes WHERE outcome = 'COMPLETE'
)
SELECT passer_char, receiver_char, count(*) AS passes
FROM e WHERE passer_char IS NOT NULL AND receiver_char IS NOT NULL GROUP BY 1, 2
