-- Views over the input tables that the plain SQL statements share. They favour clarity over speed.
WITH matches AS (
    SELECT * FROM match_details
    WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_type_number ORDER BY stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC
    ) = 1
),
typed_deliveries AS (
    SELECT * REPLACE (
        if(regexp_full_match(runs, '[0-9]+'), try_cast(runs AS BIGINT), NULL) AS runs,
        if(regexp_full_match(extras, '[0-9]+'), try_cast(extras AS BIGINT), NULL) AS extras,
        if(regexp_full_match(total, '[0-9]+'), try_cast(total AS BIGINT), NULL) AS total
    )
    FROM deliveries
),
illegal_positions AS (
    SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, true AS is_illegal
    FROM deliveries WHERE extra_type IN ('wides', 'noballs')
),
balls AS (
    SELECT DISTINCT match_type_number, innings_no, over_no, ball_no, team_name, bowler, batter, non_striker,
        coalesce(runs, 0) AS runs, coalesce(total, 0) AS total, is_illegal IS NULL AS is_legal
    FROM typed_deliveries LEFT JOIN illegal_positions USING (match_type_number, innings_no, over_no, ball_no)
    WHERE row_no = 1
),
bowler_wicket_rows AS (
    SELECT * FROM deliveries
    WHERE player_out_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
),
venue_members AS (
    SELECT DISTINCT split_part(venue, ',', 1) AS venue_name, coalesce(max(city), 'NA') AS city
    FROM match_details WHERE venue IS NOT NULL GROUP BY venue
),
team_totals AS (
    SELECT match_type_number, team_name, max(over_no) AS over_played,
        sum(runs)::BIGINT AS runs, sum(extras)::BIGINT AS extras, sum(extra_runs)::BIGINT AS extra_runs,
        sum(total)::BIGINT AS total, count(*) AS total_bowls, nullif(count(player_out_kind), 0) AS wickets_loss
    FROM typed_deliveries GROUP BY match_type_number, team_name
)
