WITH pauses AS (
    SELECT host, path, datediff('second', lag("time") OVER history, "time") AS gap
    FROM (SELECT DISTINCT host, path, "time" FROM requests WHERE host IS NOT NULL)
    WINDOW history AS (PARTITION BY host, path ORDER BY "time")
    QUALIFY gap IS NOT NULL
),
periods AS (
    SELECT host, path, gap AS period_seconds
    FROM pauses
    GROUP BY host, path, gap
    QUALIFY row_number() OVER (PARTITION BY host, path ORDER BY count(*) DESC, gap) = 1
)
SELECT host, path,
    count(*) AS gaps,
    period_seconds,
    count(*) FILTER (abs(gap - period_seconds) <= 1) AS steady_gaps
FROM pauses JOIN periods USING (host, path)
GROUP BY host, path, period_seconds
HAVING gaps >= 10 AND steady_gaps * 5 >= gaps * 4
