SELECT server,
    lag("time") OVER (PARTITION BY server ORDER BY "time") AS silent_from,
    "time" AS silent_until,
    datediff('second', silent_from, silent_until) AS seconds
FROM requests
QUALIFY seconds > 3600
