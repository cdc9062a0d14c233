SELECT match_type_number, event_name, stg_file_name, stg_file_row_number,
    count(match_type_number) OVER (PARTITION BY match_type_number) AS rows_with_number
FROM match_details QUALIFY rows_with_number > 1 ORDER BY match_type_number
