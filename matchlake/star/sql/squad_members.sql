SELECT DISTINCT country AS team_name, player_name FROM match_players
