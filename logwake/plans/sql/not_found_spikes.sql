WITH timed AS (
    SELECT *, date_trunc('hour', "time") AS hour_start FROM requests WHERE "time" IS NOT NULL
),
hours AS (SELECT hour_start, count(*) FILTER (status = 404) AS not_found FROM timed GROUP BY 1),
worst AS (
    SELECT hour_start, path AS top_path
    FROM timed
    WHERE status = 404
    GROUP BY hour_start, path
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, path) = 1
)
SELECT hours.hour_start, hours.not_found,
    avg(earlier.not_found) AS baseline_mean,
    stddev_samp(earlier.not_found) AS baseline_stddev,
    top_path
FROM hours
JOIN worst USING (hour_start)
JOIN hours earlier ON earlier.hour_start < hours.hour_start
    AND earlier.hour_start >= hours.hour_start - INTERVAL 168 HOUR
WHERE hours.not_found >= 10
GROUP BY hours.hour_start, hours.not_found, top_path
HAVING count(*) >= 24 AND hours.not_found > baseline_mean + 3 * baseline_stddev
