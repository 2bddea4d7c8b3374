SELECT path, bytes,
    row_number() OVER ranking AS rank,
    (sum(bytes) OVER ranking)::BIGINT AS cumulative_bytes,
    cumulative_bytes / nullif(sum(bytes) OVER (), 0) AS cumulative_share
FROM (SELECT path, sum(content_size)::BIGINT AS bytes FROM requests GROUP BY path)
WINDOW ranking AS (ORDER BY bytes DESC, path)
