-- Hours spent in each status name before the next change.
WITH valid AS (
  SELECT projectid, bugid, CAST(trim(progress_status_id) AS BIGINT) AS code,
         try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS ts
  FROM (SELECT DISTINCT * FROM bugtracking)
  WHERE regexp_full_match(trim(progress_status_id), '[+-]?[0-9]{1,18}')
    AND try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
ordered AS (
  SELECT projectid, code, ts, lead(ts) OVER (PARTITION BY projectid, bugid ORDER BY ts, code) AS next_ts FROM valid
)
SELECT l.progressstatusname AS status_name, count(*) AS changes,
       avg((epoch(next_ts) - epoch(ts)) / 3600.0) AS avg_hours,
       max((epoch(next_ts) - epoch(ts)) / 3600.0) AS max_hours
FROM ordered o
LEFT JOIN progress_status_lookup l ON o.projectid = l.projectid AND o.code = l.progressstatusid
WHERE next_ts IS NOT NULL
GROUP BY 1
