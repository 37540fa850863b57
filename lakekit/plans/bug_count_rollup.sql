-- Distinct bugs by area and severity, with area subtotals and a total.
WITH d AS (SELECT DISTINCT projectid, bugid, game_area, severity FROM bugs)
SELECT CASE grouping(game_area, severity) WHEN 0 THEN 'detail' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       game_area, severity, count(*) AS bugs
FROM d GROUP BY ROLLUP (game_area, severity)
