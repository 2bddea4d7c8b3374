WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY "time", line_id) AS place
    FROM requests
    WHERE host IS NOT NULL AND "time" IS NOT NULL AND status IS NOT NULL
),
clients AS (SELECT host, row_number() OVER (ORDER BY min(place)) AS client FROM kept GROUP BY host),
audiences AS (SELECT file, count(DISTINCT host) AS hosts FROM kept GROUP BY file)
SELECT client, "time", if(hosts >= 5, kept.file, NULL) AS file, status, content_size
FROM kept JOIN clients USING (host) JOIN audiences USING (file)
