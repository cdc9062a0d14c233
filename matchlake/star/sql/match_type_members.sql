SELECT DISTINCT match_type FROM match_details WHERE match_type IS NOT NULL
