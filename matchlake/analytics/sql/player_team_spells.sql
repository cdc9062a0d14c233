WITH appearances AS (
    SELECT DISTINCT player_name, country, match_type_number, event_date
    FROM match_players JOIN matches USING (match_type_number) WHERE event_date IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY event_date, match_type_number, country) AS overall,
        row_number() OVER (PARTITION BY player_name, country ORDER BY event_date, match_type_number) AS for_team
    FROM appearances
),
spells AS (
    SELECT player_name, country, min(overall) AS began, min(event_date) AS valid_from, count(*) AS appearances
    FROM numbered GROUP BY player_name, country, overall - for_team
)
SELECT player_name, (row_number() OVER career)::INTEGER AS spell_no, country AS team_name, valid_from,
    lead(valid_from) OVER career AS valid_to, appearances
FROM spells WINDOW career AS (PARTITION BY player_name ORDER BY began)
