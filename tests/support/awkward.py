"""Generate small input tables with key collisions, nulls and corrupt data. All names and corrupt text are synthetic.

The tables satisfy only the constraints that the real tables guarantee: non-nullable columns are populated,
ids are unique, and rows with the same lineage or position are exact duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import samples

TEAMS = ["Ash", "ash", "Ash ", "Élan", "Zed", "NA", "a|b", "𝒜 XI", "Ｚ XI"]
PEOPLE = [
    "Ann",
    "ann",
    "Ann ",
    "Bo",
    "Çy",
    "d'Eth",
    'Q "q" \\',
    "𝒜l",
    "Ｚo",
    "None",
    "{x}",
    "true",
]
MATCH_NUMBERS = [-(2**62), -3, 0, *range(1, 30), 33, 34, 40, 2**31, 2**40 + 1, 2**62]
FILE_NAMES = [
    *(f"2020/{number}.json" for number in range(60)),
    "_hidden.json",
    ".dot/a.json",
    "A.json",
    "a.json",
    "a.json/b.json",
    "../up.json",
    "x y/ü [1]*?:%20#.json",
    "packed.json.gz",
    "long" * 90,
]
VENUES = [
    "Oval",
    "Oval, North",
    "Oval, South",
    "Oval ,North",
    "OVAL",
    "Park, A, B",
    ", nameless",
    "Dome",
]
CITIES = ["North", "South", "north", "Émst", "NA", "𝒜", "Ｚ"]
EXTRAS = ["wides", "noballs", "byes", "legbyes", "penalty", "Wides"]
DISMISSAL_KINDS = [
    "caught",
    "caught",
    "bowled",
    "stumped",
    "run out",
    "caught and bowled",
    "retired hurt",
    "lbw",
    "x" * 301,
]
EDGE_CASE_VALUES = [
    None,
    "",
    "null",
    "\\n",
    "\n",
    "four",
    "4",
    "-3",
    "007",
    " 4",
    "4\n",
    "+4",
    "٤",
    4.5,
    4.0,
    -1,
    10**20,
]
EDGE_CASE_SHAPES = [True, {}, [], [1], {"a": 1}, "[]", '{"a":1}']
EDGE_CASE_COUNTS = [
    None,
    "",
    "four",
    "04",
    "-1",
    "+1",
    "1.0",
    " 1",
    "1\n",
    "٤",
    "9" * 25,
    "1200",
]
EDGE_CASE_FIELDERS = [
    "[]",
    "{}",
    '{"name":"Bo"}',
    "[1,null]",
    '[{"name":7}]',
    '[{"name":"null"}]',
    "[{",
    '[{"name":"Bo"}] x',
]

# Just before a daylight saving transition in Adelaide, when the clocks skip an hour.
START_TS = datetime(2022, 10, 2, 1, 30)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _TableGenerator(seed).tables()


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        uploads = self.uploads()
        team_ids = list(range(3, 40, 4))
        return {
            "landed_files": uploads,
            "raw_matches": self.repeated(self.raw_matches(uploads)),
            "match_corrections": self.corrections(),
            "match_details": self.repeated(
                [self.match(lineage) for lineage in self.places(110)]
            ),
            "match_players": self.repeated([self.listing() for _ in range(900)]),
            "deliveries": self.repeated(
                [
                    row
                    for number in self.sample(MATCH_NUMBERS, 32)
                    for row in self.deliveries(number)
                ]
            ),
            "known_teams": [
                {"team_id": team_id, "team_name": self.choice(TEAMS[:-2])}
                for team_id in team_ids
            ],
            "known_players": [
                {
                    "player_id": 7 * i,
                    "team_id": self.choice([*team_ids, 5000]),
                    "player_name": name,
                }
                for i, name in enumerate(self.choices(PEOPLE[:-1], k=22))
            ],
            "known_venues": [
                {
                    "venue_id": 5,
                    "venue_name": "Oval",
                    "city": "𝒜",
                    "capacity": 900,
                    "lattitude": Decimal("1.500000"),
                },
                {"venue_id": 9, "venue_name": "Oval", "city": "𝒜", "flood_light": True},
                {
                    "venue_id": 2**40,
                    "venue_name": "Gone",
                    "city": "NA",
                    "established_date": date(1814, 6, 22),
                },
            ],
        }

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def moment(self) -> datetime:
        return START_TS + timedelta(
            days=self.choice([0, 0, -900, 400]), seconds=self.randrange(6) * 1200.25
        )

    def day(self) -> date:
        return date(self.choice([2019, 2021, 2023]), 12, self.randint(29, 31))

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def places(self, count: int) -> list[dict]:
        document_keys = {
            (self.choice(FILE_NAMES[35:]), self.randint(1, 2), self.moment())
            for _ in range(count)
        }
        return [samples.lineage_fields(*key) for key in sorted(document_keys)]

    def spoiled(self, value, corruption_rate: float):
        if self.random() < corruption_rate:
            return self.choice(EDGE_CASE_VALUES + EDGE_CASE_SHAPES)
        if isinstance(value, dict):
            return {
                key: self.spoiled(child, corruption_rate)
                for key, child in value.items()
                if self.random() > corruption_rate / 2
            }
        return (
            [self.spoiled(item, corruption_rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def fielders(self) -> list[dict]:
        return [
            {"substitute": self.choice([True, False, "true", None]), "name": name}
            for name in self.choices(PEOPLE, k=self.randint(1, 3))
        ]

    def ball(self) -> dict:
        extras = {
            extra_type: self.randint(0, 4)
            for extra_type in self.sample(EXTRAS, self.choice([0, 0, 1, 2]))
        }
        wickets = [
            {
                "kind": self.choice(DISMISSAL_KINDS),
                "player_out": self.choice(PEOPLE),
                "fielders": self.fielders(),
            }
            for _ in range(self.choice([0, 0, 1, 2]))
        ]
        return samples.ball(
            *self.choices(PEOPLE, k=3), self.choice([0, 1, 4, 6]), extras, wickets
        )

    def over(self) -> list[dict]:
        return [self.ball() for _ in range(self.randint(0, 3))]

    def document(self) -> dict:
        teams = self.choices(TEAMS, k=2)
        innings = [
            samples.innings(team, *(self.over() for _ in range(self.randint(0, 2))))
            for team in self.choices(teams, k=self.randint(0, 3))
        ]
        document = samples.document(
            self.choice([*MATCH_NUMBERS, *range(100, 130), "12"]),
            innings,
            event=self.maybe(
                {
                    "name": "Cup",
                    "match_number": self.maybe(2, 0.5),
                    "stage": self.maybe("Final"),
                },
                0.7,
            ),
            dates=[
                self.choice(
                    [str(self.day())] * 20
                    + ["2019-02-30", "2019-2-3", "2020-01-01T00", "0000-01-01"]
                )
            ],
            match_type=self.choice(["T20", "t20"]),
            season=self.choice([2019, "2019/20"]),
            team_type="club",
            gender="female",
            overs=self.choice([20, "20", 2**31]),
            balls_per_over=self.choice([5, 6]),
            city=self.choice(CITIES),
            venue=self.choice(VENUES),
            teams=teams,
            toss={
                "winner": self.choice(teams),
                "decision": self.choice(["bat", "FIELD", "bat first-up"]),
            },
            outcome=self.choice(
                [
                    {"winner": teams[0]},
                    {"result": "tie"},
                    {"result": "no result"},
                    {"result": "draw"},
                ]
            ),
            players={
                team: self.choices(PEOPLE, k=self.randint(0, 2))
                for team in [*teams, self.choice(["null", "Zed"])]
            },
            officials={
                role: self.choices(PEOPLE, k=self.randint(0, 3))
                for role in (
                    "match_referees",
                    "reserve_umpires",
                    "tv_umpires",
                    "umpires",
                )
            },
            registry={
                "people": {
                    f"p{self.randrange(200)}": f"p{self.randrange(200)}"
                    for _ in range(2)
                }
            },
        )
        return self.spoiled(document, 0.02)

    def text(self, value) -> str:
        return json.dumps(
            value,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1, "\t"]),
        )

    def content(self) -> str:
        documents = [self.document() for _ in range(self.randint(0, 3))] + self.choice(
            [[], [None], [[self.document()]]]
        )
        text = self.text(documents if self.random() < 0.3 else self.document())
        offset = self.randrange(len(text))
        corrupt_variants = [
            "",
            " \r\n\t",
            "\f",
            "null",
            " [ ] ",
            "\ufeff" + text,
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text.replace(",", " ", 1),
            text.replace('"revision"', '"revision": 0, "\\u0072evision"', 1),
            text + "\n" + text,
            text + "," + text,
            text + "]",
            "<html>busy</html>",
        ]
        return self.choice(corrupt_variants) if self.random() < 0.35 else text

    def uploads(self) -> list[dict]:
        uploads = []
        for upload_id in range(-4, 300, 2):
            file_name = self.choice(FILE_NAMES)
            content = self.content()
            if uploads and self.random() < 0.15:
                earlier_upload = self.choice(uploads)
                file_name = self.choice([file_name, earlier_upload["file_name"]])
                content = earlier_upload["content"]
            uploads.append(
                samples.upload_row(upload_id, file_name, content, self.moment())
            )
        self.shuffle(uploads)
        return uploads

    def raw_matches(self, uploads: list[dict]) -> list[dict]:
        latest_content = {
            row["file_name"]: row["content"]
            for row in sorted(uploads, key=lambda row: row["upload_id"])
        }
        rows = []
        for raw_row in self.places(100):
            file_name = raw_row["stg_file_name"]
            if self.random() < 0.1:
                raw_row["stg_file_hashkey"] = samples.lineage_fields(
                    file_name, content=latest_content.get(file_name)
                )["stg_file_hashkey"]
            document = self.document()
            for column in ("meta", "info", "innings"):
                text = self.text(
                    document.get(column) if isinstance(document, dict) else document
                )
                raw_row[column] = (
                    self.choice([text[:-1], text + "}", text + "]", ""])
                    if self.random() < 0.04
                    else text
                )
            rows.append(raw_row)
        return rows

    def corrections(self) -> list[dict]:
        valid_info = '{"city": "New", "event": {"name": "Redone"}, "x": [null, 1.5]}'
        new_infos = [None, None, valid_info, "{}", "[1]", "{", "{} x"]
        return [
            samples.correction_row(
                correction_id,
                self.choice(["delete", "renumber", "renumber", "Delete"]),
                self.choice(MATCH_NUMBERS),
                self.maybe(self.choice([*MATCH_NUMBERS, *range(500, 560)]), 0.8),
                self.choice(new_infos),
            )
            for correction_id in self.sample(range(200), 70)
        ]

    def match(self, lineage: dict) -> dict:
        teams = self.choices(TEAMS, [8, 8, 1, 1, 1, 1, 1, 1, 1], k=2)
        event_date = self.day()
        nullable_fields = {
            "match_type_number": self.choice(MATCH_NUMBERS),
            "event_name": self.maybe("Cup", 0.8),
            "event_date": event_date,
            "event_year": event_date.year,
            "match_type": self.choice(["T20", "T20", "t20"]),
            "season": "2019",
            "gender": self.choice(["female", "male"]),
            "overs": self.choice(["20", "20", "10", "0", "5000", "fifty", None]),
            "city": self.maybe(self.choice(CITIES), 0.7),
            "venue": self.choice(VENUES),
            "first_team": teams[0],
            "second_team": teams[1],
            "match_result": self.choice(
                ["Result declared"] * 4 + ["Tie", "No result", "draw"]
            ),
            "toss_winner": self.choice([*teams * 4, "Nobody"]),
            "toss_decision": self.choice(["Bat", "Field"]),
        }
        fields_with_nulls = {
            name: self.maybe(value, 0.95) for name, value in nullable_fields.items()
        }
        return {
            **fields_with_nulls,
            "match_stage": "NA",
            "winner": self.choice([*teams * 3, "NA", "Zed"]),
            **lineage,
        }

    def listing(self) -> dict:
        return {
            "match_type_number": self.choice([*MATCH_NUMBERS[:-4], 77]),
            "player_name": (name := self.choice(PEOPLE[1:])),
            "country": self.choice([*TEAMS, "Unheard"] if name == "Bo" else TEAMS[:2]),
            **samples.lineage_fields(self.choice(FILE_NAMES)),
        }

    def deliveries(self, number: int) -> list[dict]:
        rows = []
        for innings_no in self.sample([1, 2, 3], self.choice([1, 3, 3])):
            team, players = self.choice(TEAMS[:2]), self.choices(PEOPLE, k=3)
            for over_no in self.sample(
                [1, 2, 3, 5, 6, 7, 8, 9, 16, 1023, 1024, 2**31 - 1], self.randint(1, 6)
            ):
                mutation_rate = self.choice([0, 0.15])
                for ball_no in [1, 2, 3, 4, 5, 6, 7, 8, 9, 65][: self.randint(1, 10)]:
                    if self.random() < 0.15:
                        players[self.randrange(3)] = self.choice(PEOPLE)
                    row_numbers = (
                        self.choice([[1, 2], [1, 2, 3, 4], [2, 3]])
                        if self.random() < 2 * mutation_rate
                        else [1]
                    )
                    ball_key = (number, innings_no, over_no, ball_no)
                    rows += [
                        self.delivery(ball_key, row_no, team, players, mutation_rate)
                        for row_no in row_numbers
                    ]
        return rows

    def delivery(
        self,
        ball_key: tuple,
        row_no: int,
        team: str,
        players: list[str],
        mutation_rate: float,
    ) -> dict:
        players_by_role = dict(
            zip(("bowler", "batter", "non_striker"), players, strict=True)
        )
        row = samples.delivery(
            *ball_key,
            row_no,
            self.choice([0, 1, 4, 6]) if mutation_rate else 0,
            team_name=team,
            **players_by_role,
        )
        mutations = [
            {
                "extra_type": self.maybe(self.choice(EXTRAS)),
                "extra_runs": self.maybe(self.choice([0, 1, 2, -1000])),
            },
            {
                "player_out_kind": self.maybe(self.choice(DISMISSAL_KINDS)),
                "player_out": self.maybe(self.choice(players)),
                "player_out_fielders": self.maybe(
                    self.choice(
                        [self.text(self.fielders()), self.choice(EDGE_CASE_FIELDERS)]
                    )
                ),
            },
        ] * 3 + [
            {self.choice(["runs", "extras", "total"]): self.choice(EDGE_CASE_COUNTS)},
            {
                self.choice(list(players_by_role)): self.choice(PEOPLE),
                "team_name": self.choice(TEAMS),
            },
        ]
        for mutation in mutations:
            if self.random() < mutation_rate:
                row |= mutation
        return row
