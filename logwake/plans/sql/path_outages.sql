WITH judged AS (
    SELECT *, status < 400 AS is_good, count(*) FILTER (status < 400) OVER history AS successes
    FROM requests
    WHERE "time" IS NOT NULL AND path <> ''
        AND (status BETWEEN 200 AND 399 OR status = 404 OR status BETWEEN 500 AND 599)
    WINDOW history AS (PARTITION BY path ORDER BY "time", line_id)
)
SELECT bad.path,
    first(bad.line_id ORDER BY bad."time", bad.line_id) AS first_line_id,
    min(bad."time") AS started_at,
    max(bad."time") AS last_failed_at,
    count(*) AS failures,
    good."time" AS recovered_at
FROM (FROM judged WHERE NOT is_good AND successes > 0) bad
LEFT JOIN (FROM judged WHERE is_good) good
    ON good.path = bad.path AND good.successes = bad.successes + 1
GROUP BY bad.path, bad.successes, good."time"
HAVING failures >= 3
