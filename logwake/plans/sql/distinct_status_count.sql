SELECT count(*) AS count FROM (SELECT DISTINCT status FROM requests)
