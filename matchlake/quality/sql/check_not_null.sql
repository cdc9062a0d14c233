WITH filled AS (
    SELECT 'match_details' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM match_details) ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'match_players', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM match_players) ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'deliveries', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM deliveries) ON COLUMNS(* EXCLUDE (row_count)))
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_rows,
    name IN (
        'match_type_number', 'event_date', 'match_type', 'first_team', 'second_team', 'match_result', 'winner',
        'toss_winner', 'toss_decision', 'player_name', 'country', 'team_name', 'over_no', 'bowler', 'batter', 'non_striker'
    ) AS is_required,
    is_required AND null_rows > 0 AS violated
FROM filled
