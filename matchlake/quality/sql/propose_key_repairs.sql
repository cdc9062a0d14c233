WITH shared AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY match_type_number, event_date, first_team, second_team
            ORDER BY event_name IS NULL, stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC
        ) = 1 AS is_best
    FROM (SELECT DISTINCT * FROM match_details)
    QUALIFY count(match_type_number) OVER (PARTITION BY match_type_number) > 1
),
sorted AS (
    SELECT *, CASE WHEN NOT is_best THEN 'delete' WHEN row_number() OVER played = 1 THEN 'keep' ELSE 'renumber' END AS proposal
    FROM shared
    WINDOW played AS (
        PARTITION BY match_type_number, is_best
        ORDER BY event_date NULLS FIRST, stg_modified_ts, stg_file_name, stg_file_row_number
    )
)
SELECT stg_file_name, stg_file_row_number, stg_modified_ts, match_type_number, proposal,
    CASE WHEN proposal = 'renumber'
        AND count(*) FILTER (proposal = 'renumber') OVER (PARTITION BY match_type_number) = 1
        AND NOT EXISTS (SELECT 1 FROM match_details taken WHERE taken.match_type_number = sorted.match_type_number + 1)
    THEN match_type_number + 1 END AS proposed_number
FROM sorted
