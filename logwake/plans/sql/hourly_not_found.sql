SELECT hour("time")::INTEGER AS hour, count(*) AS count FROM requests WHERE status = 404 GROUP BY 1
