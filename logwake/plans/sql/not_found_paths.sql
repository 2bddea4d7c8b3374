SELECT DISTINCT path FROM requests WHERE status = 404
