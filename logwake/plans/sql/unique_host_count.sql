SELECT count(DISTINCT host) AS count FROM requests
