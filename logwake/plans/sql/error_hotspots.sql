WITH known AS (
    SELECT date, server, host, status BETWEEN 400 AND 599 AS is_error,
        if(file LIKE '%/%/%', split_part(file, '/', 2), '') AS section
    FROM requests
    WHERE date IS NOT NULL AND status IS NOT NULL
),
slices AS (
    SELECT date, server, host, section, count(*) AS requests, count(*) FILTER (is_error) AS errors
    FROM known
    GROUP BY date, CUBE (server, host, section)
    HAVING host IS NOT NULL OR grouping(host) = 1
),
hot AS (
    SELECT s.*, s.errors / d.errors AS error_share,
        (d.errors - s.errors) / (d.requests - s.requests) AS other_error_rate
    FROM slices s
    JOIN slices d ON d.date = s.date AND coalesce(d.server, d.host, d.section) IS NULL
    WHERE s.errors >= 10 AND 20 * s.errors >= d.errors AND s.requests < d.requests
        AND s.errors * (d.requests - s.requests) >= 3 * (d.errors - s.errors) * s.requests
)
SELECT * FROM hot s
WHERE NOT EXISTS (
    FROM hot b
    WHERE b.date = s.date
        AND (b.server, b.host, b.section) IS DISTINCT FROM (s.server, s.host, s.section)
        AND (b.server IS NULL OR b.server = s.server)
        AND (b.host IS NULL OR b.host = s.host)
        AND (b.section IS NULL OR b.section = s.section)
)
