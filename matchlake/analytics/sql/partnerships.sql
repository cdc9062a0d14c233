WITH paired AS (
    SELECT *, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b FROM balls
),
marked AS (
    SELECT *, [player_a, player_b] IS DISTINCT FROM lag([player_a, player_b]) OVER in_order AS is_new
    FROM paired WINDOW in_order AS (PARTITION BY match_type_number, innings_no ORDER BY over_no, ball_no)
),
numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER so_far)::INTEGER AS partnership_no
    FROM marked WINDOW so_far AS (PARTITION BY match_type_number, innings_no ORDER BY over_no, ball_no)
)
SELECT match_type_number, innings_no, partnership_no, player_a, player_b, min(over_no) AS first_over,
    max(over_no) AS last_over, count(*) AS balls, sum(total)::BIGINT AS runs,
    sum(if(batter = player_a, runs, 0))::BIGINT AS runs_a, sum(if(batter = player_b, runs, 0))::BIGINT AS runs_b
FROM numbered GROUP BY 1, 2, 3, 4, 5
