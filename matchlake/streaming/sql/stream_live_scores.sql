WITH innings AS (
    SELECT match_type_number, innings_no, max(team_name) AS team_name, max(over_no) AS last_over,
        count(DISTINCT (over_no, ball_no, player_out, player_out_kind)) FILTER (player_out_kind IS NOT NULL) AS wickets
    FROM deliveries GROUP BY match_type_number, innings_no
),
scores AS (
    SELECT match_type_number, innings_no, sum(total)::BIGINT AS scored, count(*) FILTER (is_legal) AS legal
    FROM balls GROUP BY ALL
)
SELECT match_type_number, innings_no, team_name, coalesce(scored, 0) AS runs, wickets,
    coalesce(legal, 0) AS legal_balls, last_over
FROM innings LEFT JOIN scores USING (match_type_number, innings_no)
