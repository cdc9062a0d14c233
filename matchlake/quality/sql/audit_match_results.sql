WITH scored AS (
    SELECT match_type_number, match_result, winner, first_team, second_team,
        (sum(total) FILTER (team_name = first_team))::BIGINT AS first_score,
        (sum(total) FILTER (team_name = second_team))::BIGINT AS second_score
    FROM matches JOIN balls USING (match_type_number)
    WHERE match_result IN ('Result declared', 'Tie') AND first_team <> second_team
        AND (overs IS NULL OR innings_no IN (1, 2))
    GROUP BY ALL
)
SELECT match_type_number, match_result, winner,
    CASE sign(first_score - second_score) WHEN 1 THEN first_team WHEN -1 THEN second_team ELSE 'NA' END AS winner_by_score,
    first_score, second_score
FROM scored WHERE first_score IS NOT NULL AND second_score IS NOT NULL AND winner <> winner_by_score
