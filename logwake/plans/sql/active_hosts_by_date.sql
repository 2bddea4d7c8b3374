WITH activity AS (SELECT DISTINCT host, date FROM requests WHERE host IS NOT NULL)
SELECT date,
    count(*) AS daily_hosts,
    (SELECT count(*) FROM (SELECT min(date) AS first FROM activity GROUP BY host)
        WHERE first = d.date) AS new_hosts,
    (SELECT count(DISTINCT host) FROM activity a
        WHERE a.date BETWEEN d.date - 6 AND d.date) AS hosts_7d,
    (SELECT count(DISTINCT host) FROM activity a
        WHERE a.date BETWEEN d.date - 27 AND d.date) AS hosts_28d
FROM activity d
WHERE date IS NOT NULL
GROUP BY date
