-- Per pass detail tag: occurrences, passes carrying it, completed passes.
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
tags AS (
  SELECT player_id, event_name, event_step, event_params, outcome,
         unnest(CASE WHEN json_type(j, '$.pass_details') = 'ARRAY'
                     THEN json_extract_string(j, '$.pass_details[*]') END) AS tag
  FROM passes
),
per_pass AS (
  SELECT player_id, event_name, event_step, event_params, tag, count(*) AS n,
         bool_or(coalesce(outcome = 'COMPLETE', false)) AS done
  FROM tags WHERE tag IS NOT NULL GROUP BY ALL
)
SELECT tag, sum(n)::BIGINT AS occurrences, count(*) AS passes, count(*) FILTER (WHERE done) AS completed_passes
FROM per_pass GROUP BY tag
