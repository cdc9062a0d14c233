WITH survivors AS (
    SELECT * FROM (SELECT DISTINCT * FROM match_details)
    QUALIFY event_name IS NOT NULL
        OR count(event_name) OVER (PARTITION BY match_type_number) = 0
        OR (match_type_number IN (SELECT match_type_number FROM match_corrections WHERE fix_kind = 'delete')) IS NOT TRUE
),
renumberings AS (
    SELECT match_type_number, arg_max(new_number, correction_id) AS new_number
    FROM match_corrections WHERE fix_kind = 'renumber' AND new_number IS NOT NULL GROUP BY ALL
),
repaired AS (
    SELECT stg_file_name, stg_file_row_number, stg_modified_ts, event_name, event_date, match_type_number AS old_number,
        coalesce(
            if(count(*) OVER (PARTITION BY match_type_number) > 1 AND row_number() OVER latest = 1, new_number, NULL),
            match_type_number
        ) AS final_number
    FROM survivors LEFT JOIN renumberings USING (match_type_number)
    WINDOW latest AS (
        PARTITION BY match_type_number
        ORDER BY event_date DESC NULLS LAST, stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC
    )
)
SELECT * EXCLUDE (final_number), final_number AS match_type_number,
    count(final_number) OVER (PARTITION BY final_number) > 1 AS still_shared
FROM repaired
