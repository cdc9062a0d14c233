WITH counted (table_name, key_text, row_count) AS (
    SELECT 'match_details', match_type_number::VARCHAR, count(*) FROM match_details GROUP BY match_type_number
    UNION ALL
    SELECT 'match_players', concat_ws('|', match_type_number, country, player_name), count(*)
    FROM match_players GROUP BY match_type_number, country, player_name
    UNION ALL
    SELECT 'deliveries', concat_ws('|', match_type_number, innings_no, over_no, ball_no, row_no), count(*)
    FROM deliveries GROUP BY match_type_number, innings_no, over_no, ball_no, row_no
    UNION ALL
    SELECT 'known_teams', team_name, count(*) FROM known_teams GROUP BY team_name
    UNION ALL
    SELECT 'known_players', concat_ws('|', team_id, player_name), count(*) FROM known_players GROUP BY team_id, player_name
    UNION ALL
    SELECT 'known_venues', concat_ws('|', venue_name, city), count(*) FROM known_venues GROUP BY venue_name, city
)
SELECT table_name, key_text, if(key_text IS NULL, 'null', 'repeated') AS problem, row_count
FROM counted WHERE key_text IS NULL OR row_count > 1
