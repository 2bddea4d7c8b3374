SELECT status, count(*) AS count, ln(count(*)) AS log_count FROM requests GROUP BY status
