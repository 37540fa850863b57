-- Latest status per tracked bug: latest time, then larger code.
WITH valid AS (
  SELECT projectid, bugid,
         CAST(trim(progress_status_id) AS BIGINT) AS code,
         try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS ts
  FROM bugtracking
  WHERE regexp_full_match(trim(progress_status_id), '[+-]?[0-9]{1,18}')
    AND try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY projectid, bugid ORDER BY ts DESC, code DESC) AS rn FROM valid
)
SELECT r.projectid, r.bugid, r.code AS status_id, l.progressstatusname AS status_name, r.ts AS status_time
FROM ranked r
LEFT JOIN progress_status_lookup l ON r.projectid = l.projectid AND r.code = l.progressstatusid
WHERE r.rn = 1
