WITH details AS (
    SELECT match_type_number, count(*) AS detail_rows, bool_or(match_result = 'No result') AS no_result
    FROM match_details WHERE match_type_number IS NOT NULL GROUP BY ALL
)
SELECT match_type_number, coalesce(detail_rows, 0) AS detail_rows, coalesce(player_rows, 0) AS player_rows,
    coalesce(delivery_rows, 0) AS delivery_rows, coalesce(no_result, false) AS no_result
FROM details
FULL JOIN (SELECT match_type_number, count(*) AS player_rows FROM match_players GROUP BY ALL) p USING (match_type_number)
FULL JOIN (SELECT match_type_number, count(*) AS delivery_rows FROM deliveries GROUP BY ALL) d USING (match_type_number)
WHERE details.detail_rows IS NULL OR p.player_rows IS NULL OR d.delivery_rows IS NULL
