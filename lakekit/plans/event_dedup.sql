-- Distinct telemetry rows with their copy counts.
SELECT player_id, event_name, event_step, event_params, count(*) AS copies
FROM single_player_pond GROUP BY ALL
