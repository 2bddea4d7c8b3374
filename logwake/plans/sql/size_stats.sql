SELECT min(content_size) AS min, avg(content_size) AS avg, max(content_size) AS max FROM requests
