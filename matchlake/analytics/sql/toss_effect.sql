WITH counts AS (
    SELECT match_type, toss_decision, count(*) AS matches, count(*) FILTER (winner = toss_winner) AS toss_winner_wins
    FROM matches
    WHERE match_type IS NOT NULL AND toss_decision IS NOT NULL
        AND (winner = first_team OR winner = second_team) AND (toss_winner = first_team OR toss_winner = second_team)
    GROUP BY CUBE (match_type, toss_decision) HAVING count(*) > 0
)
SELECT *, toss_winner_wins / matches AS win_share, (2 * toss_winner_wins - matches) / sqrt(matches) AS z_score
FROM counts
