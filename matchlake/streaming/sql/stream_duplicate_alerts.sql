SELECT match_type_number, count(*) AS documents, count(*) - count(event_name) AS without_event,
    min(stg_modified_ts) AS first_seen, list_sort(list(stg_modified_ts))[2] AS clash_at,
    count(DISTINCT event_date) > 1 AS dates_differ
FROM (SELECT DISTINCT * FROM match_details)
WHERE match_type_number IS NOT NULL GROUP BY match_type_number HAVING count(*) > 1
