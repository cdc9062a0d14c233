WITH sides AS (
    SELECT *, unnest([first_team, second_team]) AS team_name FROM matches
    WHERE event_date IS NOT NULL AND match_type IS NOT NULL AND first_team <> second_team
),
history AS (
    SELECT team_name, match_type, event_date, winner = team_name AS won,
        count(*) FILTER (winner <> team_name) OVER (
            PARTITION BY team_name, match_type ORDER BY event_date, match_type_number
        ) AS setbacks
    FROM sides
),
streaks AS (
    SELECT team_name, match_type, setbacks, count(*) AS played, count(*) FILTER (won) AS wins,
        min(event_date) FILTER (won) AS first_win, max(event_date) FILTER (won) AS last_win
    FROM history GROUP BY ALL
)
SELECT team_name, match_type, sum(played)::BIGINT AS matches, max(wins) AS longest_streak,
    first(first_win ORDER BY wins DESC, setbacks) AS streak_start,
    first(last_win ORDER BY wins DESC, setbacks) AS streak_end,
    first(wins ORDER BY setbacks DESC) AS current_streak
FROM streaks GROUP BY ALL
