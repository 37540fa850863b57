-- Per severity and age in days: bugs at risk, bugs closed and the Kaplan-Meier share still open.
WITH valid AS (
  SELECT projectid, bugid,
         CAST(trim(progress_status_id) AS BIGINT) AS code,
         try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS ts
  FROM bugtracking
  WHERE regexp_full_match(trim(progress_status_id), '[+-]?[0-9]{1,18}')
    AND try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
opened AS (
  SELECT DISTINCT projectid, bugid, severity, CAST(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS DATE) AS d
  FROM bugs WHERE try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
cur AS (
  SELECT projectid, bugid, code, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY projectid, bugid ORDER BY ts DESC, code DESC) AS rn FROM valid)
  WHERE rn = 1
),
closed AS (
  SELECT DISTINCT c.projectid, c.bugid, CAST(c.ts AS DATE) AS e
  FROM cur c JOIN progress_status_lookup l ON c.projectid = l.projectid AND c.code = l.progressstatusid
  WHERE l.progressstatusname LIKE '%Closed%' OR l.progressstatusname = 'Resolved'
),
lives AS (SELECT o.severity, o.d, c.e FROM opened o LEFT JOIN closed c USING (projectid, bugid)),
aged AS (
  SELECT severity, e IS NOT NULL AS ended,
         CASE WHEN e IS NULL THEN (SELECT greatest(max(d), max(e)) FROM lives) - d ELSE greatest(e - d, 0) END AS age
  FROM lives
),
ends AS (SELECT severity, age, count(*) AS closed FROM aged WHERE ended GROUP BY ALL),
risk AS (
  SELECT x.severity, x.age, x.closed,
         (SELECT count(*) FROM aged a WHERE a.severity IS NOT DISTINCT FROM x.severity AND a.age >= x.age) AS at_risk
  FROM ends x
)
SELECT severity, CAST(age AS INTEGER) AS days_open, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY severity ORDER BY age) AS open_share
FROM risk
