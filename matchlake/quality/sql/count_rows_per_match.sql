WITH marks (match_type_number, source, match_result) AS (
    SELECT match_type_number, 'details', match_result FROM match_details WHERE match_type_number IS NOT NULL
    UNION ALL SELECT match_type_number, 'players', NULL FROM match_players
    UNION ALL SELECT match_type_number, 'deliveries', NULL FROM deliveries
)
SELECT match_type_number, count(*) FILTER (source = 'details') AS detail_rows,
    count(*) FILTER (source = 'players') AS player_rows, count(*) FILTER (source = 'deliveries') AS delivery_rows,
    count(*) FILTER (match_result = 'No result') > 0 AS no_result
FROM marks GROUP BY match_type_number
