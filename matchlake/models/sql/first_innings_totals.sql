SELECT match_type_number, sum(total) AS actual_total, event_date, overs
FROM balls JOIN matches USING (match_type_number)
WHERE innings_no = 1 AND event_date IS NOT NULL AND regexp_full_match(overs, '[0-9]+')
GROUP BY ALL HAVING max(over_no) > 5
