-- Per severity: bugs confirmed or closed, mean days between first and last such change.
WITH history AS (
  SELECT b.*, t.progress_status_id, t.dateassigned, l.progressstatusname
  FROM bugs b
  LEFT JOIN bugtracking t ON b.projectid = t.projectid AND b.bugid = t.bugid
  LEFT JOIN progress_status_lookup l
    ON b.projectid = l.projectid
   AND l.progressstatusid = CASE WHEN regexp_full_match(trim(t.progress_status_id), '[+-]?[0-9]{1,18}')
                                 THEN CAST(trim(t.progress_status_id) AS BIGINT) END
),
per_bug AS (
  SELECT projectid, bugid, severity,
         min(try_strptime(dateassigned, '%I:%M %p %m-%d-%Y')) AS opened,
         max(try_strptime(dateassigned, '%I:%M %p %m-%d-%Y')) AS closed
  FROM history
  WHERE progressstatusname = 'Confirmed' OR progressstatusname LIKE '%Closed%'
  GROUP BY projectid, bugid, severity
)
SELECT severity, count(*) AS bug_count,
       avg(date_diff('day', CAST(opened AS DATE), CAST(closed AS DATE))) AS avg_open_days
FROM per_bug GROUP BY severity ORDER BY severity ASC NULLS FIRST
