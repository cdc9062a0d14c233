WITH listed AS (
    SELECT match_type_number, innings_no, over_no, ball_no, coalesce(sum(extra_runs), 0)::BIGINT AS listed_extras
    FROM (SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, extra_type, extra_runs FROM deliveries)
    GROUP BY ALL
)
SELECT DISTINCT match_type_number, innings_no, over_no, ball_no,
    CASE WHEN runs + extras + total IS NULL THEN 'unreadable'
         WHEN total <> runs + extras THEN 'total_mismatch'
         WHEN extras <> listed_extras THEN 'extras_mismatch' END AS problem,
    runs, extras, total, listed_extras
FROM typed_deliveries JOIN listed USING (match_type_number, innings_no, over_no, ball_no)
WHERE row_no = 1 AND problem IS NOT NULL
