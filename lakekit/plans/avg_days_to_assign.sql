-- Mean calendar days from creation to assignment per severity, rounded half up.
SELECT severity,
       round(CAST(avg(date_diff('day',
             CAST(try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS DATE),
             CAST(try_strptime(assignedtime_local, '%I:%M %p %m-%d-%Y') AS DATE))) AS DECIMAL(38, 10)), 2)::DOUBLE
         AS avg_open_days
FROM bugs
GROUP BY severity
ORDER BY severity ASC NULLS FIRST
