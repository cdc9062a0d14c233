WITH people AS (
    SELECT match_type_number, team_name, player_role, player_name, count(*) AS delivery_rows
    FROM (
        SELECT *, unnest(['batter', 'non_striker', 'bowler']) AS player_role,
            unnest([batter, non_striker, bowler]) AS player_name
        FROM (SELECT DISTINCT * FROM deliveries)
    )
    WHERE match_type_number IN (SELECT match_type_number FROM match_players)
    GROUP BY ALL
)
SELECT match_type_number, team_name, player_role, player_name,
    if(count(country) > 0, 'wrong_side', 'unlisted') AS problem, delivery_rows
FROM people LEFT JOIN match_players USING (match_type_number, player_name)
GROUP BY match_type_number, team_name, player_role, player_name, delivery_rows
HAVING count(*) FILTER ((player_role = 'bowler') = (country <> team_name)) = 0
