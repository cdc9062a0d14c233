WITH factors AS (
    SELECT *,
        (SELECT count(*) FROM known_teams t WHERE t.team_name = d.team_name)
        * (SELECT count(*) FROM known_players WHERE player_name = bowler)
        * (SELECT count(*) FROM known_players WHERE player_name = batter)
        * (SELECT count(*) FROM known_players WHERE player_name = non_striker) AS factor
    FROM deliveries d
)
SELECT match_type_number, count(DISTINCT (innings_no, over_no, ball_no)) AS balls,
    count(DISTINCT (innings_no, over_no, ball_no, row_no)) AS distinct_rows, count(*) AS clean_rows,
    count(*) FILTER (factor = 0) AS dropped_rows, count(*) FILTER (factor > 1) AS multiplied_rows,
    sum(factor)::BIGINT AS fact_rows
FROM factors GROUP BY match_type_number
