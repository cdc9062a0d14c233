WITH lengths AS (
    SELECT match_type_number, team_name, max(length(extra_type)) AS extra_type, max(length(player_out)) AS player_out,
        max(length(player_out_kind)) AS player_out_kind
    FROM deliveries GROUP BY ALL
),
-- Plain digits count even if no BIGINT holds them, as the greatest one.
scores AS (
    SELECT match_type_number, team_name,
        least(sum(coalesce(try_cast(total AS BIGINT), 9223372036854775807)), 9223372036854775807)::BIGINT AS total
    FROM deliveries WHERE regexp_full_match(total, '[0-9]+') GROUP BY ALL
),
measured (match_type_number, team_name, measure, found, allowed) AS (
    SELECT match_type_number, team_name, 'overs_played', over_played, 99::BIGINT FROM team_totals
    UNION ALL SELECT match_type_number, team_name, 'bowls_played', total_bowls, 999 FROM team_totals
    UNION ALL SELECT match_type_number, team_name, 'extra_runs_scored', extra_runs, 999 FROM team_totals
    UNION ALL SELECT match_type_number, team_name, 'total_score', total, 999 FROM scores
    UNION ALL SELECT match_type_number, team_name, 'wicket_lost', wickets_loss, 99 FROM team_totals
    UNION ALL SELECT match_type_number, team_name, 'extra_type', extra_type, 300 FROM lengths
    UNION ALL SELECT match_type_number, team_name, 'player_out', player_out, 300 FROM lengths
    UNION ALL SELECT match_type_number, team_name, 'player_out_kind', player_out_kind, 300 FROM lengths
    UNION ALL
    SELECT match_type_number, 'NA', 'total_overs', max(coalesce(try_cast(overs AS BIGINT), 9223372036854775807)), 999
    FROM match_details
    WHERE match_type_number IS NOT NULL AND regexp_full_match(overs, '[0-9]+') GROUP BY match_type_number
)
SELECT * FROM measured WHERE abs(found) > allowed
