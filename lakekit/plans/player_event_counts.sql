-- Distinct rows per player and cleaned event name.
SELECT player_id, lower(trim(event_name)) AS event, count(*) AS events
FROM (SELECT DISTINCT * FROM single_player_pond) GROUP BY 1, 2
