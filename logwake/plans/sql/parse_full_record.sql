WITH records AS (
    SELECT line_id, "time", "timestamp", regexp_extract(
        value,
        '(?s)^([^[:space:]]+) ([^[:space:]]+) ([^[:space:]]+) \[[^[:space:]]{20} [+-]\d{4}\] '
            || '"(.*?)" (\d{3}) (\d{1,18}|-)( "([^"]*)" "([^"]*)")?[[:space:]]*$',
        ['host', 'ident', 'auth_user', 'request', 'status', 'size', 'extras', 'referrer', 'agent']
    ) AS f
    FROM requests
),
valid_records AS (
    SELECT *, regexp_extract(
        f.request,
        '(?s)^([^[:space:]]+) (.+?)(?: (HTTP/[^[:space:]]+))?$',
        ['method', 'target', 'protocol']
    ) AS r
    FROM records
    WHERE "time" IS NOT NULL AND f.status <> ''
)
SELECT line_id,
    "time" IS NOT NULL AS valid,
    nullif(f.host, '-') AS host,
    nullif(f.ident, '-') AS ident,
    nullif(f.auth_user, '-') AS auth_user,
    "time" - to_minutes(
        if("timestamp"[22] = '-', -1, 1) * ("timestamp"[23:24]::INT * 60 + "timestamp"[25:26]::INT)
    ) AS utc_time,
    nullif(r.method, '') AS method,
    nullif(r.target, '') AS target,
    nullif(r.protocol, '') AS protocol,
    try_cast(f.status AS INTEGER) AS status,
    try_cast(nullif(f.size, '-') AS BIGINT) AS content_size,
    if(f.extras <> '', nullif(f.referrer, '-'), NULL) AS referrer,
    if(f.extras <> '', nullif(f.agent, '-'), NULL) AS agent
FROM access_log LEFT JOIN valid_records USING (line_id)
