SELECT count(*) AS count FROM requests WHERE status = 404
