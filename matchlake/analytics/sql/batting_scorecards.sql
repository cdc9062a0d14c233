WITH batted AS (
    SELECT DISTINCT match_type_number, innings_no, unnest([batter, non_striker]) AS player_name FROM balls
),
wides AS (
    SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, true AS is_wide
    FROM deliveries WHERE extra_type = 'wides'
),
on_strike AS (
    SELECT match_type_number, innings_no, batter AS player_name, sum(runs)::BIGINT AS scored,
        count(*) FILTER (is_wide IS NULL) AS faced, count(*) FILTER (runs = 4) AS fours, count(*) FILTER (runs = 6) AS sixes
    FROM balls LEFT JOIN wides USING (match_type_number, innings_no, over_no, ball_no) GROUP BY ALL
),
last_wickets AS (
    SELECT match_type_number, innings_no, player_out AS player_name, player_out_kind
    FROM deliveries WHERE player_out_kind IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_type_number, innings_no, player_out ORDER BY over_no DESC, ball_no DESC, row_no DESC
    ) = 1
)
SELECT match_type_number, innings_no, player_name, coalesce(scored, 0) AS runs, coalesce(faced, 0) AS balls_faced,
    coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes, 100 * scored / nullif(faced, 0) AS strike_rate,
    coalesce(player_out_kind, 'not out') AS how_out
FROM batted
LEFT JOIN on_strike USING (match_type_number, innings_no, player_name)
LEFT JOIN last_wickets USING (match_type_number, innings_no, player_name)
