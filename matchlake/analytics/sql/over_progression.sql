WITH overs AS (
    SELECT match_type_number, innings_no, over_no, coalesce(sum(total) FILTER (row_no = 1), 0)::BIGINT AS runs,
        count(DISTINCT (ball_no, player_out, player_out_kind)) FILTER (player_out_kind IS NOT NULL) AS wickets
    FROM (SELECT DISTINCT * FROM typed_deliveries) GROUP BY ALL
),
running AS (
    SELECT *, (sum(runs) OVER so_far)::BIGINT AS runs_so_far, (sum(wickets) OVER so_far)::BIGINT AS wickets_so_far,
        sum(runs) FILTER (innings_no = 1) OVER (PARTITION BY match_type_number) AS first_innings
    FROM overs
    WINDOW so_far AS (PARTITION BY match_type_number, innings_no ORDER BY over_no)
)
SELECT * EXCLUDE (first_innings),
    if(innings_no = 2 AND first_innings IS NOT NULL, greatest(first_innings + 1 - runs_so_far, 0), NULL)::BIGINT AS runs_needed
FROM running
