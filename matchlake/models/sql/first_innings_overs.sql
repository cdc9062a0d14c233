WITH scores AS (
    SELECT match_type_number, over_no, coalesce(sum(total) FILTER (row_no = 1), 0) AS runs,
        count(DISTINCT (ball_no, player_out, player_out_kind)) FILTER (player_out_kind IS NOT NULL) AS wickets
    FROM (SELECT DISTINCT * FROM typed_deliveries) WHERE innings_no = 1 GROUP BY ALL
)
SELECT match_type, over_no, sum(wickets) OVER so_far - wickets AS lost, runs, sum(wickets) OVER so_far AS wickets_so_far,
    lead(over_no) OVER so_far AS next_over
FROM scores JOIN matches USING (match_type_number)
WHERE match_type IS NOT NULL AND overs IS NOT NULL AND match_result IN ('Result declared', 'Tie')
WINDOW so_far AS (PARTITION BY match_type_number ORDER BY over_no)
