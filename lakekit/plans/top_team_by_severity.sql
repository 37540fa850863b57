-- Team with most severity C bugs; ties to the smaller name, NULL team last.
SELECT testteam, count(*) AS bugs_found
FROM bugs WHERE severity = 'C'
GROUP BY testteam
ORDER BY bugs_found DESC, testteam ASC NULLS LAST
LIMIT 1
