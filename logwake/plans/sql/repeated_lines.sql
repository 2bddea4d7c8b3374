SELECT value,
    count(*) AS copies,
    count(DISTINCT log_file) AS log_files,
    min(line_id) AS first_line_id
FROM access_log
WHERE value <> ''
GROUP BY value
HAVING copies > 1
