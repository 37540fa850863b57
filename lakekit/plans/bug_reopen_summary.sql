-- Per project: tracked bugs, bugs ever reopened, reopen percentage.
WITH named AS (
  SELECT t.projectid, t.bugid, l.progressstatusname
  FROM bugtracking t
  LEFT JOIN progress_status_lookup l
    ON t.projectid = l.projectid
   AND l.progressstatusid = CASE WHEN regexp_full_match(trim(t.progress_status_id), '[+-]?[0-9]{1,18}')
                                 THEN CAST(trim(t.progress_status_id) AS BIGINT) END
),
agg AS (
  SELECT projectid, count(DISTINCT bugid) AS tracked_bugs,
         count(DISTINCT CASE WHEN progressstatusname = 'Reopened' THEN bugid END) AS reopened_bugs
  FROM named GROUP BY projectid
)
SELECT projectid, tracked_bugs, reopened_bugs,
       round(CAST(reopened_bugs * 100.0 / tracked_bugs AS DECIMAL(38, 10)), 2)::DOUBLE AS reopen_pct
FROM agg
