WITH per_match AS (
    SELECT match_type_number, bowler, count(*) AS taken
    FROM (
        SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, player_out, player_out_kind, bowler
        FROM bowler_wicket_rows
    )
    GROUP BY ALL
),
per_season AS (
    SELECT season, match_type, gender, bowler, sum(taken)::BIGINT AS wickets, max(taken) AS best_match
    FROM per_match JOIN matches USING (match_type_number)
    WHERE season IS NOT NULL AND match_type IS NOT NULL AND gender IS NOT NULL
    GROUP BY ALL
)
SELECT season, match_type, gender, bowler,
    (rank() OVER (PARTITION BY season, match_type, gender ORDER BY wickets DESC))::INTEGER AS place, wickets, best_match
FROM per_season QUALIFY place <= 10
