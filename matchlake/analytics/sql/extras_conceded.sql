WITH extra_rows AS (
    SELECT * FROM deliveries WHERE extra_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_type_number, innings_no, over_no, ball_no, extra_type ORDER BY row_no) = 1
),
charged AS (
    SELECT CASE WHEN team_name = first_team THEN second_team WHEN team_name = second_team THEN first_team END AS fielding_team,
        season, extra_type, coalesce(extra_runs, 0) AS given
    FROM extra_rows JOIN matches USING (match_type_number)
)
SELECT fielding_team, season,
    sum(if(extra_type = 'wides', given, 0))::BIGINT AS wides,
    sum(if(extra_type = 'noballs', given, 0))::BIGINT AS noballs,
    sum(if(extra_type = 'byes', given, 0))::BIGINT AS byes,
    sum(if(extra_type = 'legbyes', given, 0))::BIGINT AS legbyes,
    sum(if(extra_type IN ('wides', 'noballs', 'byes', 'legbyes'), 0, given))::BIGINT AS other_extras,
    sum(given)::BIGINT AS all_extras
FROM charged WHERE fielding_team IS NOT NULL AND season IS NOT NULL GROUP BY ALL
