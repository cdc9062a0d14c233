WITH members AS (
    SELECT team_name AS team, player_name, min(player_id) AS player_id
    FROM known_players JOIN known_teams USING (team_id) GROUP BY ALL
),
marked AS (
    SELECT d.*,
        CASE WHEN team_name = first_team THEN second_team WHEN team_name = second_team THEN first_team END AS fielding,
        row_no = min(row_no) OVER (PARTITION BY d.match_type_number, innings_no, over_no, ball_no, extra_type) AS keeps_extra,
        row_no = min(row_no) OVER (
            PARTITION BY d.match_type_number, innings_no, over_no, ball_no, player_out, player_out_kind
        ) AS keeps_wicket
    FROM (SELECT DISTINCT * FROM typed_deliveries) d LEFT JOIN matches m ON m.match_type_number = d.match_type_number
)
SELECT match_type_number, innings_no, over_no, ball_no, row_no,
    (SELECT min(team_id) FROM known_teams t WHERE t.team_name = marked.team_name) AS team_id,
    (SELECT player_id FROM members WHERE team = fielding AND player_name = bowler) AS bowler_id,
    (SELECT player_id FROM members WHERE team = team_name AND player_name = batter) AS batter_id,
    (SELECT player_id FROM members WHERE team = team_name AND player_name = non_striker) AS non_striker_id,
    if(row_no = 1, runs, 0) AS runs,
    coalesce(if(keeps_extra, extra_runs, NULL), 0) AS extra_runs,
    coalesce(if(keeps_extra, extra_type, NULL), 'None') AS extra_type,
    coalesce(if(keeps_wicket, player_out, NULL), 'None') AS player_out,
    coalesce(if(keeps_wicket, player_out_kind, NULL), 'None') AS player_out_kind
FROM marked
