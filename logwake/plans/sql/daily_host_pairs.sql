SELECT DISTINCT host, day(date)::INTEGER AS day FROM requests WHERE host IS NOT NULL
