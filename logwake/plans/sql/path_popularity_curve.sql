SELECT (row_number() OVER (ORDER BY count(*) DESC, path) - 1)::INTEGER AS rank,
    path,
    count(*) AS count
FROM requests
GROUP BY path
QUALIFY rank < 1000
