SELECT line_id, value FROM access_log WHERE NOT regexp_matches(value, '[0-9]$')
