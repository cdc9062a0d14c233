SELECT DISTINCT match_type_number, over_no,
    bool_or(team_name = winner) OVER (PARTITION BY match_type_number) AS chase_won, event_date
FROM deliveries JOIN matches USING (match_type_number)
WHERE innings_no = 2 AND event_date IS NOT NULL AND regexp_full_match(overs, '[0-9]+') AND winner <> 'NA'
