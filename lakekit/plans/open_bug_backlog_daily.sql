-- Daily opened and closed bugs and the open backlog, every day of the span.
WITH valid AS (
  SELECT projectid, bugid,
         CAST(trim(progress_status_id) AS BIGINT) AS code,
         try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS ts
  FROM bugtracking
  WHERE regexp_full_match(trim(progress_status_id), '[+-]?[0-9]{1,18}')
    AND try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
opened AS (
  SELECT DISTINCT projectid, bugid, CAST(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS DATE) AS d
  FROM bugs WHERE try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
cur AS (
  SELECT projectid, bugid, code, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY projectid, bugid ORDER BY ts DESC, code DESC) AS rn FROM valid)
  WHERE rn = 1
),
closed AS (
  SELECT CAST(c.ts AS DATE) AS d
  FROM cur c JOIN progress_status_lookup l ON c.projectid = l.projectid AND c.code = l.progressstatusid
  WHERE (l.progressstatusname LIKE '%Closed%' OR l.progressstatusname = 'Resolved')
    AND EXISTS (SELECT 1 FROM opened o WHERE o.projectid = c.projectid AND o.bugid = c.bugid)
),
ev AS (
  SELECT d, sum(o) AS opened, sum(c) AS closed
  FROM (SELECT d, 1 AS o, 0 AS c FROM opened UNION ALL SELECT d, 0, 1 FROM closed) GROUP BY d
),
spine AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(d) FROM ev) AS TIMESTAMP),
                                     CAST((SELECT max(d) FROM ev) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
),
daily AS (
  SELECT s.day, CAST(coalesce(e.opened, 0) AS BIGINT) AS opened, CAST(coalesce(e.closed, 0) AS BIGINT) AS closed
  FROM spine s LEFT JOIN ev e ON s.day = e.d
)
SELECT day, opened, closed,
       CAST(sum(opened) OVER (ORDER BY day) - sum(closed) OVER (ORDER BY day) AS BIGINT) AS open_backlog
FROM daily
WHERE day >= (SELECT min(d) FROM opened)
ORDER BY day
