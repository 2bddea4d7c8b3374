WITH spans AS (
    SELECT min("time") AS started_at, max("time") AS ended_at
    FROM visit_requests
    WHERE origin = 'archive'
    GROUP BY host, visit_no
),
dated AS (
    SELECT *, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM spans
),
moments AS (SELECT DISTINCT midnight, greatest(started_at, midnight) AS moment FROM dated),
counted AS (
    SELECT midnight, moment,
        count(*) AS on_date,
        count(*) FILTER (moment BETWEEN started_at AND ended_at) AS at_moment
    FROM moments JOIN dated USING (midnight)
    GROUP BY midnight, moment
)
SELECT midnight::DATE AS date, on_date AS open_visits, at_moment AS peak, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY at_moment DESC, moment) = 1
