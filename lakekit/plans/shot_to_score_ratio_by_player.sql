-- Per player: shots, scores and the smoothed ratio.
SELECT player_id, count(*) FILTER (WHERE event_name = 'shot') AS shots,
       count(*) FILTER (WHERE event_name = 'score') AS scores,
       round(CAST(100.0 * count(*) FILTER (WHERE event_name = 'score')
                  / (count(*) FILTER (WHERE event_name = 'shot') + 1) AS DECIMAL(38, 10)), 2)::DOUBLE AS stsr
FROM single_player_pond WHERE event_name IN ('shot', 'score')
GROUP BY player_id
