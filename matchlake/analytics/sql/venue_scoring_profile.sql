WITH scores AS (
    SELECT match_type_number, split_part(venue, ',', 1) AS venue_name, match_type, sum(total)::BIGINT AS score,
        bool_or(winner = team_name) AS won
    FROM balls JOIN matches USING (match_type_number)
    WHERE innings_no = 1 AND venue IS NOT NULL AND match_type IS NOT NULL AND coalesce(match_result, '') <> 'No result'
    GROUP BY ALL
)
SELECT venue_name, match_type, count(*) AS matches, avg(score) AS mean_score, median(score) AS median_score,
    max(score) AS highest_score, count(*) FILTER (won) AS batting_first_wins
FROM scores GROUP BY ALL
