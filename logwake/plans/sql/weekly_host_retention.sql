WITH weeks AS (
    SELECT DISTINCT host, date_trunc('week', date)::DATE AS week
    FROM requests
    WHERE host IS NOT NULL AND date IS NOT NULL
),
cohorts AS (
    SELECT host, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_hosts
    FROM weeks
    GROUP BY host
)
SELECT cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS active_hosts,
    cohort_hosts,
    count(*) / cohort_hosts AS retention
FROM weeks JOIN cohorts USING (host)
GROUP BY cohort_week, week, cohort_hosts
