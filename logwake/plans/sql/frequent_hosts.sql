SELECT host FROM requests GROUP BY host HAVING count(*) > 10
