SELECT if(host IS NULL OR date IS NULL OR status IS NULL, 'quarantine', 'requests') AS target,
    CASE
        WHEN host IS NULL THEN 'no_host'
        WHEN date IS NULL THEN 'no_time'
        WHEN status IS NULL THEN 'no_status'
        ELSE date::VARCHAR
    END AS bucket,
    count(*) AS row_count,
    min(line_id) AS min_line_id,
    max(line_id) AS max_line_id
FROM requests
GROUP BY 1, 2
