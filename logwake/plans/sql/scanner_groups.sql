WITH RECURSIVE scanners AS (
    SELECT host, count(*) FILTER (status = 404) AS not_found
    FROM requests
    WHERE host IS NOT NULL
    GROUP BY host
    HAVING not_found >= 10 AND not_found * 2 >= count(*)
),
probes AS (
    SELECT DISTINCT host, path
    FROM requests SEMI JOIN scanners USING (host)
    WHERE status = 404 AND path <> ''
),
links AS (
    SELECT DISTINCT a.host AS source, b.host AS target FROM probes a JOIN probes b USING (path)
),
reach (host, other) AS (
    SELECT host, host FROM scanners
    UNION
    SELECT host, target FROM reach JOIN links ON source = other
)
SELECT host, not_found, min(other) AS group_host, count(*) AS group_size
FROM scanners JOIN reach USING (host)
GROUP BY host, not_found
