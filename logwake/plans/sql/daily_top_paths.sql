WITH ranked AS (
    SELECT date, path, count(*) AS requests,
        row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, path) AS rank,
        count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
    FROM requests
    WHERE date IS NOT NULL
    GROUP BY date, path
)
SELECT today.date, today.rank::INTEGER AS rank, today.path, today.requests, today.share,
    yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.path = today.path AND yesterday.date = today.date - 1
WHERE today.rank <= 10
