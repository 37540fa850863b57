-- Matched (bug row, history row) pairs.
SELECT b.projectid, b.bugid, b.severity, b.createdtime_local, t.progress_status_id, t.dateassigned
FROM bugs b JOIN bugtracking t ON b.projectid = t.projectid AND b.bugid = t.bugid
