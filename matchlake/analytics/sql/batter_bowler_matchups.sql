WITH outs AS (
    SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, player_out AS batter, true AS is_out
    FROM bowler_wicket_rows
)
SELECT batter, bowler, count(DISTINCT match_type_number) AS matches, count(*) AS balls, sum(runs)::BIGINT AS runs,
    count(*) FILTER (runs IN (4, 6)) AS boundaries, count(is_out) AS dismissals
FROM balls LEFT JOIN outs USING (match_type_number, innings_no, over_no, ball_no, batter)
GROUP BY batter, bowler
