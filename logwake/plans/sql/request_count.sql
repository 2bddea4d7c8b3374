SELECT count(*) AS count FROM requests
