SELECT host, count(*) AS count FROM requests GROUP BY host
