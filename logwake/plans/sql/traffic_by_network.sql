WITH dotted AS (
    SELECT *, try_cast(string_split(host, '.') AS BIGINT[]) AS octets
    FROM requests
    WHERE regexp_full_match(host, '\d{1,3}(\.\d{1,3}){3}')
),
addressed AS (
    SELECT *, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS address
    FROM dotted
    WHERE list_max(octets) <= 255
),
placed AS (
    SELECT *
    FROM addressed LEFT JOIN ip_blocks ON address BETWEEN first_address AND last_address
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY last_address::HUGEINT - first_address, block_id
    ) = 1
)
SELECT network,
    count(DISTINCT address) AS addresses,
    count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    sum(content_size)::BIGINT AS bytes
FROM placed
GROUP BY network
