WITH teams AS (SELECT DISTINCT unnest([first_team, second_team, winner]) AS team FROM match_details),
fact AS (
    SELECT match_type_number FROM matches JOIN teams ON toss_winner = team
    WHERE event_date IS NOT NULL AND first_team IS NOT NULL AND second_team IS NOT NULL AND match_type IS NOT NULL
        AND toss_decision IS NOT NULL AND match_result IS NOT NULL
),
players AS (SELECT DISTINCT country, player_name FROM match_players JOIN teams ON country = team),
ids AS (SELECT player_name, count(*) AS n FROM players GROUP BY ALL),
joined AS (
    SELECT match_type_number, bowlers.n * batters.n * partners.n AS n
    FROM deliveries JOIN teams ON team_name = team
    JOIN ids bowlers ON bowlers.player_name = bowler
    JOIN ids batters ON batters.player_name = batter
    JOIN ids partners ON partners.player_name = non_striker
)
SELECT 'date_tbl' AS table_name, count(DISTINCT event_date) AS row_count, 0::BIGINT AS orphan_rows FROM match_details
UNION ALL SELECT 'referee_tbl', 0, 0
UNION ALL SELECT 'team_tbl', count(team), 0 FROM teams
UNION ALL SELECT 'player_tbl', count(*), 0 FROM players
UNION ALL SELECT 'venue_tbl', count(*), 0 FROM venue_members
UNION ALL SELECT 'match_type_tbl', count(DISTINCT match_type), 0 FROM match_details
UNION ALL SELECT 'match_fact_tbl', count(*), 0 FROM fact
UNION ALL
SELECT 'delivery_fact', coalesce(sum(n), 0)::BIGINT,
    coalesce(sum(n) FILTER (match_type_number NOT IN (SELECT match_type_number FROM fact)), 0)::BIGINT
FROM joined
