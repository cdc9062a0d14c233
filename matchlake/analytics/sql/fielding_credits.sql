WITH wickets AS (
    SELECT * FROM deliveries WHERE player_out_kind IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_type_number, innings_no, over_no, ball_no, player_out, player_out_kind ORDER BY row_no
    ) = 1
),
listed AS (
    SELECT *, unnest(json_extract(if(json_valid(player_out_fielders), player_out_fielders, NULL), '$[*]')) AS entry
    FROM wickets WHERE player_out_kind IN ('caught', 'stumped', 'run out')
),
credits AS (
    SELECT json_extract_string(entry, '$.name') AS fielder, player_out_kind AS kind,
        bool_or(json_extract(entry, '$.substitute')::VARCHAR = 'true') AS is_substitute
    FROM listed
    WHERE json_type(entry, '$.name') = 'VARCHAR' AND json_extract_string(entry, '$.name') NOT IN ('', 'null', '\n')
    GROUP BY match_type_number, innings_no, over_no, ball_no, player_out, player_out_kind, fielder
    UNION ALL
    SELECT bowler, 'caught', false FROM wickets WHERE player_out_kind = 'caught and bowled'
)
SELECT fielder, count(*) FILTER (kind = 'caught') AS catches, count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) FILTER (kind = 'run out') AS run_outs, count(*) FILTER (is_substitute) AS as_substitute
FROM credits GROUP BY fielder
