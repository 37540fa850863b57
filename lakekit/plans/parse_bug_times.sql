-- Distinct bug rows with parsed times and whole days to assignment.
SELECT projectid, bugid, severity, created_at, assigned_at,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(assigned_at AS DATE)) AS INTEGER) AS days_to_assign
FROM (
  SELECT projectid, bugid, severity,
         try_strptime(createdtime_local, '%I:%M %p %m-%d-%Y') AS created_at,
         try_strptime(assignedtime_local, '%I:%M %p %m-%d-%Y') AS assigned_at
  FROM (SELECT DISTINCT * FROM bugs)
)
