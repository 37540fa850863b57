-- Bugs found per team per Monday-starting week, with running totals per team.
WITH b AS (
  SELECT DISTINCT projectid, bugid, testteam,
         CAST(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS DATE) AS d
  FROM bugs WHERE try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
w AS (SELECT testteam, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS bugs_found FROM b GROUP BY 1, 2)
SELECT testteam, week_start, bugs_found,
       CAST(sum(bugs_found) OVER (PARTITION BY testteam ORDER BY week_start) AS BIGINT) AS running_total
FROM w
