WITH met AS (
    SELECT least(first_team, second_team) AS team_a, greatest(first_team, second_team) AS team_b, match_type, event_date,
        CASE WHEN winner = team_a THEN 'a' WHEN winner = team_b THEN 'b' WHEN match_result = 'Tie' THEN 'tie' END AS outcome
    FROM matches WHERE match_type IS NOT NULL AND first_team <> second_team
)
SELECT team_a, team_b, match_type, count(*) AS matches, count(*) FILTER (outcome = 'a') AS wins_a,
    count(*) FILTER (outcome = 'b') AS wins_b, count(*) FILTER (outcome = 'tie') AS ties,
    count(*) FILTER (outcome IS NULL) AS undecided, max(event_date) AS last_played
FROM met GROUP BY ALL
