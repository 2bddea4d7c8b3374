WITH aged AS (SELECT path, max(date) OVER () - date AS age FROM requests),
changes AS (
    SELECT path,
        count(*) FILTER (age <= 6) AS recent,
        count(*) FILTER (age BETWEEN 7 AND 13) AS earlier,
        recent - earlier AS change
    FROM aged
    GROUP BY path
)
SELECT if(change > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, path))::INTEGER AS rank,
    path, recent, earlier, change
FROM changes
WHERE change <> 0
QUALIFY rank <= 25
