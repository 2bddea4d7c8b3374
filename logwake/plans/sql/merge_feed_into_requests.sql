WITH stored AS (SELECT line_id, host, path, status, content_size, "time" FROM requests),
shipped AS (SELECT line_id, host, path, status, content_size, "time" FROM feed_requests),
changed AS (FROM shipped EXCEPT FROM stored)
SELECT *, if(line_id IN (SELECT line_id FROM stored), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changed USING (line_id)
