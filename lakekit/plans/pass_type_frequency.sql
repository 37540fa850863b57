-- Pass rows per payload type, most frequent first.
SELECT count(*) AS occurrences,
       CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.type') END AS shot_type
FROM single_player_pond WHERE event_name = 'pass'
GROUP BY 2 ORDER BY occurrences DESC, shot_type ASC NULLS LAST
