-- Bugs left-joined with their status changes and the status name of the bug's project.
WITH history AS (
  SELECT b.*, t.progress_status_id, t.dateassigned, l.progressstatusname
  FROM bugs b
  LEFT JOIN bugtracking t ON b.projectid = t.projectid AND b.bugid = t.bugid
  LEFT JOIN progress_status_lookup l
    ON b.projectid = l.projectid
   AND l.progressstatusid = CASE WHEN regexp_full_match(trim(t.progress_status_id), '[+-]?[0-9]{1,18}')
                                 THEN CAST(trim(t.progress_status_id) AS BIGINT) END
)
SELECT * FROM history
