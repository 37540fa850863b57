-- Used status codes that the project's lookup does not define.
SELECT t.projectid, trim(t.progress_status_id) AS status_code,
       count(*) AS change_count, count(DISTINCT t.bugid) AS bug_count
FROM bugtracking t
LEFT JOIN progress_status_lookup l
  ON t.projectid = l.projectid
 AND l.progressstatusid = CASE WHEN regexp_full_match(trim(t.progress_status_id), '[+-]?[0-9]{1,18}')
                               THEN CAST(trim(t.progress_status_id) AS BIGINT) END
WHERE t.progress_status_id IS NOT NULL
  AND trim(t.progress_status_id) NOT IN ('', 'NULL')
  AND l.progressstatusname IS NULL
GROUP BY 1, 2
