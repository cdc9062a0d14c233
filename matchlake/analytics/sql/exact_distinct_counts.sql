SELECT team_name, count(*) AS delivery_rows, count(DISTINCT match_type_number) AS matches,
    count(DISTINCT batter) AS batters, count(DISTINCT (batter, bowler)) AS matchups
FROM deliveries GROUP BY ROLLUP (team_name)
