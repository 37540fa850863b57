-- Per project: orphan history rows and pairs, and bugs without history.
WITH b AS (SELECT DISTINCT projectid, bugid FROM bugs),
t AS (SELECT projectid, bugid, count(*) AS n FROM bugtracking GROUP BY 1, 2),
j AS (
  SELECT coalesce(b.projectid, t.projectid) AS projectid, b.bugid IS NOT NULL AS in_b, t.n
  FROM b FULL JOIN t ON b.projectid = t.projectid AND b.bugid = t.bugid
)
SELECT projectid,
       CAST(coalesce(sum(CASE WHEN NOT in_b THEN n END), 0) AS BIGINT) AS orphan_rows,
       count(*) FILTER (WHERE n IS NOT NULL AND NOT in_b) AS orphan_bugs,
       count(*) FILTER (WHERE in_b AND n IS NULL) AS bugs_without_history
FROM j GROUP BY projectid
