WITH penalties AS (
    SELECT match_type_number, innings_no, over_no, ball_no, sum(most) AS penalty
    FROM (
        SELECT match_type_number, innings_no, over_no, ball_no, extra_type, max(extra_runs) AS most
        FROM deliveries WHERE extra_type IN ('wides', 'noballs') GROUP BY ALL
    )
    GROUP BY ALL
),
taken AS (
    SELECT match_type_number, innings_no, over_no, ball_no, count(DISTINCT [player_out, player_out_kind]) AS outs
    FROM bowler_wicket_rows GROUP BY ALL
),
overs AS (
    SELECT match_type_number, innings_no, bowler, over_no, count(*) FILTER (is_legal) AS legal,
        sum(runs + coalesce(penalty, 0)) AS conceded, sum(coalesce(outs, 0)) AS outs
    FROM balls
    LEFT JOIN penalties USING (match_type_number, innings_no, over_no, ball_no)
    LEFT JOIN taken USING (match_type_number, innings_no, over_no, ball_no)
    GROUP BY ALL
)
SELECT match_type_number, innings_no, bowler, sum(legal)::BIGINT AS legal_balls,
    count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens, sum(conceded)::BIGINT AS runs_conceded,
    sum(outs)::BIGINT AS wickets, 6 * sum(conceded) / nullif(sum(legal), 0) AS economy
FROM overs GROUP BY match_type_number, innings_no, bowler
