WITH bowlers AS (SELECT player_name AS bowler, player_id AS bowler_id FROM known_players),
batters AS (SELECT player_name AS batter, player_id AS batter_id FROM known_players),
partners AS (SELECT player_name AS non_striker, player_id AS non_striker_id FROM known_players)
SELECT match_type_number AS match_id, team_id, bowler_id, batter_id, non_striker_id, over_no, runs,
    coalesce(extra_runs, 0) AS extra_runs, coalesce(extra_type, 'None') AS extra_type,
    coalesce(player_out, 'None') AS player_out, coalesce(player_out_kind, 'None') AS player_out_kind
FROM typed_deliveries NATURAL JOIN known_teams NATURAL JOIN bowlers NATURAL JOIN batters NATURAL JOIN partners
