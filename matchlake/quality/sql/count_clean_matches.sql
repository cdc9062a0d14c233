SELECT 'match_details' AS table_name, count(*) AS row_count, count(DISTINCT match_type_number) AS matches FROM match_details
UNION ALL SELECT 'match_players', count(*), count(DISTINCT match_type_number) FROM match_players
UNION ALL SELECT 'deliveries', count(*), count(DISTINCT match_type_number) FROM deliveries
