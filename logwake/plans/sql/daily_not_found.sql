SELECT day(date)::INTEGER AS day, count(*) AS count FROM requests WHERE status = 404 GROUP BY 1
