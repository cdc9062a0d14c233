WITH numbers AS (
    SELECT match_type_number AS used, count(*) > 1 AS after_shared_number
    FROM (SELECT DISTINCT * FROM match_details) WHERE match_type_number IS NOT NULL GROUP BY ALL
)
SELECT used + 1 AS gap_start, next_used - 1 AS gap_end, next_used - used - 1 AS missing_numbers, after_shared_number
FROM (SELECT *, lead(used) OVER (ORDER BY used) AS next_used FROM numbers)
WHERE next_used - used > 1
