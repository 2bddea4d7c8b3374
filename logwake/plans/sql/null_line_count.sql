SELECT count(*) AS count FROM access_log WHERE value IS NULL
