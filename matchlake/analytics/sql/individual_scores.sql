SELECT match_type, event_year, sum(runs) AS score
FROM balls JOIN matches USING (match_type_number)
WHERE match_type IS NOT NULL AND event_year IS NOT NULL
GROUP BY match_type, event_year, match_type_number, innings_no, batter
