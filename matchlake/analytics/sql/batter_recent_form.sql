WITH scores AS (
    SELECT team_name, batter, match_type_number, event_date, sum(runs)::BIGINT AS runs
    FROM balls JOIN matches USING (match_type_number) WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER career - 1 AS earlier_matches, (sum(runs) OVER career - runs)::BIGINT AS earlier_runs,
    avg(runs) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_mean,
    (event_date - lag(event_date) OVER career)::INTEGER AS days_since
FROM scores
WINDOW career AS (PARTITION BY team_name, batter ORDER BY event_date, match_type_number)
