"""Test the clean layer jobs against a pure Python reference implementation."""

from matchlake.clean import queries
from matchlake.tables import DELIVERIES, MATCH_PLAYERS
from tests.support import by_hand
from tests.support.by_hand import DOCUMENT_KEY, normalize_json_columns, parse_json, part
from tests.support.datasets import assert_same_rows, distinct, collect_rows


def test_match_details(data):
    assert_same_rows(
        data.run(queries.clean_match_details),
        list(map(by_hand.match_row, data.rows("raw_matches"))),
    )


def test_squads(data):
    expected = [
        {
            **part(row, DOCUMENT_KEY),
            "match_type_number": by_hand.number_of(row),
            "country": team,
            "players": len(by_hand.items(squad)),
            "is_playing": team in by_hand.items(parse_json(row["info"]), "teams"),
        }
        for row in distinct(data.rows("raw_matches"))
        for team, squad in by_hand.members(parse_json(row["info"]), "players").items()
    ]
    assert_same_rows(data.run(queries.list_squads), expected)


def test_raw_repair_updates_match_number_and_preserves_other_values(data, warehouse):
    corrected_rows = by_hand.apply_corrections(
        data.rows("raw_matches"), data.rows("match_corrections")
    )
    output_columns = [
        *DOCUMENT_KEY,
        "match_type_number",
        "event_name",
        "city",
        "repair",
    ]
    expected = [
        part(by_hand.match_row(row) | row, output_columns) for row in corrected_rows
    ]
    assert_same_rows(data.run(queries.repair_raw_documents, warehouse.root), expected)
    assert_same_rows(
        normalize_json_columns(
            collect_rows(warehouse.read(queries.REPAIRED_RAW)), "info"
        ),
        normalize_json_columns(corrected_rows, "info"),
    )
