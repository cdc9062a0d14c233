SELECT match_type_number, team_name, count(*) FILTER (is_legal) AS legal_balls,
    count(*) FILTER (NOT is_legal) AS extra_balls, sum(total)::BIGINT AS runs,
    count(*) FILTER (balls.runs = 4) AS fours, count(*) FILTER (balls.runs = 6) AS sixes
FROM balls GROUP BY ALL
