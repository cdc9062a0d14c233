WITH sides AS (
    SELECT *, unnest([first_team, second_team]) AS side, unnest([second_team, first_team]) AS opponent
    FROM matches
    WHERE event_name IS NOT NULL AND season IS NOT NULL AND gender IS NOT NULL AND first_team <> second_team
),
scores AS (SELECT match_type_number, team_name, sum(total) AS score FROM balls GROUP BY ALL),
records AS (
    SELECT event_name, season, gender, side AS team_name, count(*) AS played, count(*) FILTER (winner = side) AS won,
        2 * won + count(*) FILTER (winner <> side AND match_result IN ('Tie', 'No result', 'draw')) AS points,
        coalesce(sum(own.score), 0)::BIGINT AS runs_for, coalesce(sum(other.score), 0)::BIGINT AS runs_against
    FROM sides
    LEFT JOIN scores own ON own.match_type_number = sides.match_type_number AND own.team_name = side
    LEFT JOIN scores other ON other.match_type_number = sides.match_type_number AND other.team_name = opponent
    GROUP BY event_name, season, gender, side
)
SELECT *,
    (rank() OVER (PARTITION BY event_name, season, gender ORDER BY points DESC, runs_for - runs_against DESC))::INTEGER AS place
FROM records
