WITH scores AS (
    SELECT match_type_number, innings_no, team_name, player_name, sum(runs)::BIGINT AS score
    FROM (
        SELECT match_type_number, innings_no, team_name, batter AS player_name, runs FROM balls
        UNION ALL
        SELECT match_type_number, innings_no, team_name, non_striker, 0 FROM balls
    )
    GROUP BY ALL
),
outs AS (
    SELECT DISTINCT match_type_number, innings_no, player_out AS player_name, true AS is_out
    FROM deliveries WHERE player_out_kind <> 'retired hurt'
)
SELECT team_name, player_name, coalesce(match_type, 'NA') AS match_type, count(*) AS innings,
    count(is_out) AS dismissals, sum(score)::BIGINT AS runs, max(score) AS best_score,
    count(*) FILTER (score >= 50 AND score < 100) AS fifties, count(*) FILTER (score >= 100) AS hundreds,
    sum(score) / nullif(count(is_out), 0) AS average
FROM scores
LEFT JOIN outs USING (match_type_number, innings_no, player_name)
LEFT JOIN matches USING (match_type_number)
GROUP BY 1, 2, 3
