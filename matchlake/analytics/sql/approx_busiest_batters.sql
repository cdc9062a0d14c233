SELECT team_name, batter, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS all_rows
FROM deliveries GROUP BY team_name, batter QUALIFY 500 * estimated_rows >= all_rows
