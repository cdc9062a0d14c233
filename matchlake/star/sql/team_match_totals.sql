SELECT * FROM team_totals
