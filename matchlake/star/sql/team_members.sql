SELECT DISTINCT team_name
FROM (SELECT unnest([first_team, second_team, winner]) AS team_name FROM match_details)
WHERE team_name IS NOT NULL
