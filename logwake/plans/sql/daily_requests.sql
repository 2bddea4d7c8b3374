SELECT day(date)::INTEGER AS day, count(*) AS count FROM requests GROUP BY 1
