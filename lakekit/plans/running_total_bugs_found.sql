-- Running total of bug rows by creation date, NULL date first.
WITH per_day AS (
  SELECT CAST(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS DATE) AS bug_created_date, count(*) AS n
  FROM bugs GROUP BY 1
)
SELECT bug_created_date,
       CAST(sum(n) OVER (ORDER BY bug_created_date ASC NULLS FIRST) AS BIGINT) AS running_total
FROM per_day ORDER BY bug_created_date ASC NULLS FIRST
