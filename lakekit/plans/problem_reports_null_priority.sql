-- Problem reports whose priority is the text NULL.
SELECT count(*) AS null_priority_count
FROM bugs WHERE issuetype = 'PR - Problem Report' AND priority = 'NULL'
