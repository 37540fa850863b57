-- Scores per shot as a percentage, one added to the shots.
SELECT round(CAST(100.0 * count(*) FILTER (WHERE event_name = 'score')
                  / (count(*) FILTER (WHERE event_name = 'shot') + 1) AS DECIMAL(38, 10)), 2)::DOUBLE AS stsr
FROM single_player_pond
