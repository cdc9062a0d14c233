WITH children (child_table, child_column, missing_value, parent) AS (
    SELECT 'match_players', 'match_type_number', match_type_number::VARCHAR, 'match' FROM match_players
    UNION ALL SELECT 'deliveries', 'match_type_number', match_type_number::VARCHAR, 'match' FROM deliveries
    UNION ALL SELECT 'known_players', 'team_id', team_id::VARCHAR, 'team id' FROM known_players
    UNION ALL SELECT 'match_details', 'first_team', first_team, 'team' FROM match_details
    UNION ALL SELECT 'match_details', 'second_team', second_team, 'team' FROM match_details
    UNION ALL SELECT 'match_details', 'toss_winner', toss_winner, 'team' FROM match_details
    UNION ALL SELECT 'match_details', 'winner', winner, 'team' FROM match_details
    UNION ALL SELECT 'deliveries', 'team_name', team_name, 'team' FROM deliveries
    UNION ALL SELECT 'deliveries', 'bowler', bowler, 'player' FROM deliveries
    UNION ALL SELECT 'deliveries', 'batter', batter, 'player' FROM deliveries
    UNION ALL SELECT 'deliveries', 'non_striker', non_striker, 'player' FROM deliveries
),
parents (missing_value, parent) AS (
    SELECT match_type_number::VARCHAR, 'match' FROM match_details
    UNION SELECT team_id::VARCHAR, 'team id' FROM known_teams
    UNION SELECT team_name, 'team' FROM known_teams
    UNION SELECT player_name, 'player' FROM known_players
)
SELECT child_table, child_column, missing_value, count(*) AS child_rows
FROM children ANTI JOIN parents USING (missing_value, parent)
WHERE missing_value IS NOT NULL GROUP BY ALL
