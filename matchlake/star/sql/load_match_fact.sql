SELECT m.match_type_number AS match_id, event_date, first_team, second_team, match_type, v.venue_name, v.city,
    if(regexp_full_match(overs, '[0-9]+'), try_cast(overs AS BIGINT), NULL) AS total_overs, 6 AS balls_per_over,
    coalesce(a.over_played, 0)::BIGINT AS overs_played_by_first_team,
    coalesce(a.total_bowls, 0) AS bowls_played_by_first_team,
    coalesce(a.extra_runs, 0) AS extra_runs_scored_by_first_team,
    coalesce(a.total, 0) AS total_score_by_first_team,
    coalesce(a.wickets_loss, 0) AS wicket_lost_by_first_team,
    coalesce(b.over_played, 0)::BIGINT AS overs_played_by_second_team,
    coalesce(b.total_bowls, 0) AS bowls_played_by_second_team,
    coalesce(b.extra_runs, 0) AS extra_runs_scored_by_second_team,
    coalesce(b.total, 0) AS total_score_by_second_team,
    coalesce(b.wickets_loss, 0) AS wicket_lost_by_second_team,
    toss_winner, toss_decision, match_result, winner
FROM matches m
LEFT JOIN venue_members v ON v.venue_name = split_part(venue, ',', 1) AND v.city = m.city
LEFT JOIN team_totals a ON a.match_type_number = m.match_type_number AND a.team_name = first_team
LEFT JOIN team_totals b ON b.match_type_number = m.match_type_number AND b.team_name = second_team
WHERE event_date IS NOT NULL AND first_team IS NOT NULL AND second_team IS NOT NULL AND match_type IS NOT NULL
    AND toss_decision IS NOT NULL AND match_result IS NOT NULL
    AND toss_winner IN (SELECT unnest([first_team, second_team, winner]) FROM match_details)
