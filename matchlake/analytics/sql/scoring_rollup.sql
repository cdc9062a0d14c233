SELECT match_type, event_year, team_name, count(DISTINCT match_type_number) AS matches,
    count(*) FILTER (is_legal) AS legal_balls, sum(total)::BIGINT AS runs,
    count(*) FILTER (balls.runs = 4) AS fours, count(*) FILTER (balls.runs = 6) AS sixes,
    6 * sum(total) / nullif(count(*) FILTER (is_legal), 0) AS run_rate
FROM balls JOIN matches USING (match_type_number)
WHERE match_type IS NOT NULL AND event_year IS NOT NULL
GROUP BY ROLLUP (match_type, event_year, team_name) HAVING count(*) > 0
