WITH hours AS (
    SELECT server, date_trunc('hour', "time") AS hour_start,
        count(*) AS requests,
        count(*) FILTER (status BETWEEN 200 AND 299) AS n_2xx,
        count(*) FILTER (status BETWEEN 300 AND 399) AS n_3xx,
        count(*) FILTER (status BETWEEN 400 AND 499) AS n_4xx,
        count(*) FILTER (status BETWEEN 500 AND 599) AS n_5xx,
        count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 599) AS n_other,
        (n_4xx + n_5xx) / count(*) AS error_rate
    FROM requests
    WHERE "time" IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (
    SELECT sum(n_4xx + n_5xx) / sum(requests)
    FROM hours peer
    WHERE peer.hour_start = hours.hour_start AND peer.server <> hours.server
) AS peer_error_rate
FROM hours
