WITH jumps AS (
    SELECT requests.server, log_file, line_id, "time",
        date - lag(date) OVER (PARTITION BY requests.server, log_file ORDER BY "time") AS days
    FROM requests JOIN access_log USING (line_id)
    WHERE "time" IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (days > 30) OVER history AS run
    FROM jumps
    WINDOW history AS (PARTITION BY server, log_file ORDER BY "time")
)
SELECT server, log_file,
    min("time") AS first_time,
    max("time") AS last_time,
    count(*) AS lines,
    min(line_id) AS first_line_id
FROM runs
GROUP BY server, log_file, run
QUALIFY row_number() OVER (PARTITION BY server, log_file ORDER BY count(*) DESC, run DESC) > 1
