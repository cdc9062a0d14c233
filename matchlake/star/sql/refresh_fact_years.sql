SELECT event_year, count(DISTINCT match_type_number) AS matches, count(*) AS delivery_rows,
    count(*) FILTER (stg_modified_ts >= TIMESTAMP '2023-01-01') AS added_rows, added_rows > 0 AS rewritten
FROM (SELECT DISTINCT * FROM deliveries) JOIN matches USING (match_type_number)
WHERE event_year IS NOT NULL GROUP BY event_year
