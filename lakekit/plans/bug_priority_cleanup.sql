-- One row per bug with its priority level (1 critical .. 4 low) and copy count.
SELECT projectid, bugid, priority,
       CASE WHEN regexp_matches(trim(priority), '^[0-9]{1,9} - ')
              THEN CAST(regexp_extract(trim(priority), '^([0-9]{1,9}) - ', 1) AS INTEGER)
            WHEN lower(trim(priority)) = 'critical' THEN 1
            WHEN lower(trim(priority)) = 'high' THEN 2
            WHEN lower(trim(priority)) = 'medium' THEN 3
            WHEN lower(trim(priority)) = 'low' THEN 4 END AS priority_level,
       count(*) AS copies
FROM bugs GROUP BY projectid, bugid, priority
