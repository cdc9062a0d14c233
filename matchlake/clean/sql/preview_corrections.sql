WITH numbers AS (
    SELECT match_type_number, count(*) AS documents, count(event_name) AS with_event,
        with_event BETWEEN 1 AND documents - 1
            AND match_type_number IN (SELECT match_type_number FROM match_corrections WHERE fix_kind = 'delete') AS deletes
    FROM (SELECT DISTINCT * FROM match_details) WHERE match_type_number IS NOT NULL GROUP BY match_type_number
)
SELECT correction_id, fix_kind, match_type_number, new_number,
    CASE WHEN fix_kind NOT IN ('delete', 'renumber') THEN 'unknown_kind'
         WHEN documents IS NULL THEN 'unknown_number'
         WHEN fix_kind = 'delete' THEN if(deletes, 'deletes', 'not_needed')
         WHEN new_number IS NULL THEN 'no_new_number'
         WHEN if(deletes, with_event, documents) = 1 THEN 'not_needed'
         WHEN correction_id < max(correction_id) FILTER (fix_kind = 'renumber' AND new_number IS NOT NULL)
             OVER (PARTITION BY match_type_number) THEN 'overruled'
         WHEN new_number IN (SELECT match_type_number FROM numbers) THEN 'renumbers_onto_taken'
         ELSE 'renumbers' END AS effect
FROM match_corrections LEFT JOIN numbers USING (match_type_number)
