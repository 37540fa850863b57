-- For every month and bug created by its end, the status of the latest change up to then.
WITH b AS (
  SELECT projectid, bugid, min(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y')) AS created
  FROM bugs GROUP BY ALL HAVING created IS NOT NULL
),
c AS (
  SELECT projectid, bugid, try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS changed, try_cast(trim(progress_status_id, ' ') AS BIGINT) AS code
  FROM bugtracking SEMI JOIN b USING (projectid, bugid)
  WHERE changed IS NOT NULL AND regexp_full_match(trim(progress_status_id, ' '), '[+-]?[0-9]+')
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(created) FROM b)),
                                     greatest((SELECT max(created) FROM b), (SELECT max(changed) FROM c)), INTERVAL 1 MONTH)) AS DATE) AS month
),
latest AS (
  SELECT month, b.projectid, b.bugid, max({'changed': changed, 'code': code}) FILTER (changed IS NOT NULL) AS l
  FROM months JOIN b ON created < month + INTERVAL 1 MONTH
  LEFT JOIN c ON c.projectid = b.projectid AND c.bugid = b.bugid AND changed < month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT month, latest.projectid, progressstatusname AS status_name, count(*) AS bugs
FROM latest LEFT JOIN progress_status_lookup p ON p.projectid = latest.projectid AND p.progressstatusid = l.code
GROUP BY ALL
