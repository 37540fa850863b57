-- Consecutive status-code pairs per bug over distinct valid changes.
WITH valid AS (
  SELECT projectid, bugid, CAST(trim(progress_status_id) AS BIGINT) AS code,
         try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') AS ts
  FROM (SELECT DISTINCT * FROM bugtracking)
  WHERE regexp_full_match(trim(progress_status_id), '[+-]?[0-9]{1,18}')
    AND try_strptime(dateassigned, '%I:%M %p %m-%d-%Y') IS NOT NULL
),
ordered AS (
  SELECT code, lead(code) OVER (PARTITION BY projectid, bugid ORDER BY ts, code) AS next_code FROM valid
)
SELECT code AS from_status, next_code AS to_status, count(*) AS transitions
FROM ordered WHERE next_code IS NOT NULL GROUP BY 1, 2
