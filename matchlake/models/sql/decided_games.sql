SELECT unnest([first_team, second_team]) AS team, unnest([second_team, first_team]) AS opponent, winner
FROM matches WHERE first_team <> second_team AND winner IN (first_team, second_team)
