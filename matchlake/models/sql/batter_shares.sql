SELECT team_name, batter, count(*) AS balls, avg((runs = 0)::INTEGER) AS dot_share,
    avg((runs = 1)::INTEGER) AS single_share, avg((runs IN (4, 6))::INTEGER) AS boundary_share
FROM balls GROUP BY ALL HAVING count(*) >= 60
