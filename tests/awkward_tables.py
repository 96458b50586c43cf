"""Small synthetic input tables that cover edge cases.

The vocabulary is tiny, which produces duplicate drafts and tied counts. Its indexes have gaps, and
two champions have identical vectors. The data is skewed: one game id, one player and one request
each account for a large share of their table. Every nullable column contains some nulls.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from draftlake.conventions import POSITIONS
from draftlake.sources.tables import SCHEMAS

CHAMPIONS = {
    "Abrax": 0,
    "Bel'Oru": 2,
    "Cindé": 3,
    "Dr. Ember": 7,
    "Fang & Fur": 9,
    "Gorrim": 10,
    "Halcyon": 11,
    "Ixtal": 20,
    "Jorund": 21,
    "Kestrel": 100,
    "Lumen": 5_000_000_000,
    "Never Picked": 5_000_000_001,
}
ALIASES = {
    "BelOru": "Bel'Oru",
    "DrEmber": "Dr. Ember",
    "Wolfking": "Fang & Fur",
    "Ixtal": "Jorund",
}
NAMES = list(CHAMPIONS)[:-1]
CHAMPION_INDEXES = [CHAMPIONS[name] for name in NAMES]
EDGE_CASE_NAMES = [
    "abrax",
    " Gorrim",
    "Cinde",
    "CINDÉ",
    "Kestr😀l",
    "Newcomer",
    "새이름",
    "",
    "x" * 300,
]
PATCHES = ["41.9", "41.10", "41.010", "9.30", "42.1", "41.9b", "41.9\n", "1234567890.1"]
TIERS = ["apex", "elite", "Apex"]
GROWING_TABLES = (
    "pro_picks",
    "ladder_picks",
    "delivered_files",
    "saved_examples",
    "draft_requests",
)
NOTES = [None, None, 'said "gg", left', "two\r\n\r\nlines", '"', "3.5"]
SEASON_START = datetime(2024, 12, 20, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def write(folder: Path, seed: int = 1, **overrides: list[dict]) -> str:
    """Write all input tables as Parquet in random row order, applying any per-table overrides."""
    chance = random.Random(seed)
    folder.mkdir(exist_ok=True)
    for name, rows in {**generate_tables(chance), **overrides}.items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns}
        )
        shuffled = pa.Table.from_pylist(chance.sample(rows, len(rows)), schema)
        pq.write_table(shuffled, folder / f"{name}.parquet")
    return str(folder)


def make_pro_game(
    gameid: str,
    champions: list[str] = NAMES[:10],
    blue_wins: bool = True,
    **common_fields,
):
    """Build the ten rows of a valid tournament game, without line numbers."""
    return [
        {
            "gameid": gameid,
            "league": "North",
            "side": "Blue" if slot < 5 else "Red",
            "position": POSITIONS[slot % 5],
            "champion": champion,
            "result": int((slot < 5) == blue_wins),
            **common_fields,
        }
        for slot, champion in enumerate(champions)
    ]


def make_ladder_game(
    matchid: str,
    champions: list[str] = NAMES[:10],
    blue_wins: bool = True,
    **common_fields,
):
    """Build the ten rows of a valid ladder game, without line numbers."""
    return [
        {
            "region": "europe",
            "matchid": matchid,
            "teamid": 100 if slot < 5 else 200,
            "position": POSITIONS[slot % 5],
            "champion": champion,
            "result": (slot < 5) == blue_wins,
            **common_fields,
        }
        for slot, champion in enumerate(champions)
    ]


def add_line_numbers(rows: list[dict], first: int = 1) -> list[dict]:
    """Return the rows with consecutive line numbers starting at `first`."""
    return [{**row, "line_no": line_no} for line_no, row in enumerate(rows, first)]


def as_csv(rows: list[dict], header: list[str], **dialect) -> str:
    """Serialize the rows as CSV, using the lowercased header names as row keys."""
    buffer = io.StringIO()
    records = [[row.get(name.lower()) for name in header] for row in rows]
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def generate_tables(chance: random.Random) -> dict[str, list[dict]]:
    pro_rows = [row for i in range(160) for row in _random_pro_rows(chance, f"G{i}")]
    pro_rows += [row for _ in range(80) for row in _random_pro_rows(chance, "TBD")]
    ladder_rows = [
        row
        for _ in range(700)
        for row in _random_ladder_rows(chance, f"G{chance.randrange(900)}")
    ]
    ladder_rows += [
        row for _ in range(300) for row in _random_ladder_rows(chance, "HOT")
    ]
    return {
        "champions": [
            {"champion": name, "champion_idx": idx} for name, idx in CHAMPIONS.items()
        ],
        "champion_aliases": [
            {"spelling": alias, "champion": name} for alias, name in ALIASES.items()
        ],
        **_make_model_tables(),
        "pro_picks": add_line_numbers(pro_rows, first=-500),
        "ladder_picks": add_line_numbers(ladder_rows, first=-500),
        "delivered_files": [_random_delivery(chance, file_id) for file_id in range(60)],
        "saved_examples": [_random_example(chance, i**3 - 1_000) for i in range(500)],
        "draft_requests": _random_requests(chance),
    }


def _maybe_null(chance: random.Random, value: object, null_rate: float = 0.1) -> object:
    return None if chance.random() < null_rate else value


def _random_timestamp(chance: random.Random) -> datetime | None:
    if chance.random() < 0.03:
        return datetime(1970, 1, 1, tzinfo=UTC) - timedelta(
            microseconds=chance.choice([0, 1])
        )
    day = chance.choice([*range(20), *range(45, 60)])
    return _maybe_null(
        chance, SEASON_START + timedelta(days=day, hours=chance.choice([0, 11, 23]))
    )


def _random_draft(chance: random.Random, pool: list) -> list:
    if chance.random() < 0.2:
        return chance.choice([pool[:10], pool[5:10] + pool[:5], pool[:5] + pool[4::-1]])
    return chance.choices(pool, k=5) + chance.sample(pool, 5)


def _add_details_and_faults(
    chance: random.Random, rows: list[dict], faults: dict[str, list]
) -> list[dict]:
    """Add patch, timestamp and bans to a game's rows; inject a fault in about a third of games."""
    common_fields = {
        "patch": _maybe_null(chance, chance.choice(PATCHES)),
        "played_at": _random_timestamp(chance),
    }
    for row in rows:
        row.update(
            common_fields,
            ban=_maybe_null(chance, chance.choice([*CHAMPIONS, *ALIASES, "?"]), 0.6),
        )
    if chance.random() < 0.3:
        chance.shuffle(rows)
    faults = {
        **faults,
        "champion": [*EDGE_CASE_NAMES, "Wolfking", None],
        "position": ["top", "TOP", "", None],
        "patch": [None, "42.1"],
        "played_at": [None, SEASON_START],
    }
    random_value = chance.random()
    if random_value < 0.26:
        column = chance.choice([*faults, "champion"])
        rows[chance.choice([0, 0, 4, 9])][column] = chance.choice(faults[column])
    elif random_value < 0.33:
        rows = chance.choice([rows[:9], rows[:5], rows + rows[:1], rows + rows])
    return rows


def _random_pro_rows(chance: random.Random, gameid: str) -> list[dict]:
    league = chance.choice(["North", 'The "A", League'])
    rows = make_pro_game(
        gameid, _random_draft(chance, NAMES), chance.random() < 0.5, league=league
    )
    for row in rows:
        row["teamname"] = chance.choice(["Owls", "Owls", "Foxes", "Hares", "", None])
    faults = {
        "gameid": ["", None],
        "league": ["Other", "", None],
        "side": ["blue", "Red ", "Red", None],
        "result": [0, 1, 2, None],
    }
    rows = _add_details_and_faults(chance, rows, faults)
    return [*rows, {**rows[0], "position": "team", "champion": None}]


def _random_ladder_rows(chance: random.Random, matchid: str) -> list[dict]:
    common_fields = {
        "region": chance.choice(["europe", "europe", "eu", "kr", "na", "KR"]),
        "tier": _maybe_null(chance, chance.choice(TIERS)),
        "fetched_at": _random_timestamp(chance),
    }
    rows = make_ladder_game(
        matchid,
        _random_draft(chance, [*NAMES, *ALIASES]),
        chance.random() < 0.5,
        **common_fields,
    )
    for row in rows:
        row["player_id"] = chance.choice(
            [None, 1, 1, 1, *range(2, 8), chance.randrange(8, 400)]
        )
    faults = {
        "matchid": ["", None],
        "teamid": [100, 300, None],
        "result": [True, False, None],
        "tier": [None, "elite"],
        "fetched_at": [None],
    }
    return _add_details_and_faults(chance, rows, faults)


def _random_delivery(chance: random.Random, file_id: int) -> dict:
    feed = chance.choice(["pro", "pro", "pro", "europe", "kr", "na", "br"])
    if feed == "pro":
        header, generate_game = [
            "gameid",
            "league",
            "side",
            "position",
            "champion",
            "result",
        ], _random_pro_rows
        edge_case_values = {
            "result": ["W", "128", "-128", "001", " 1", "1.0", "+1", "١"]
        }
    else:
        header, generate_game = [
            "matchID",
            "teamID",
            "champion",
            "result",
        ], _random_ladder_rows
        edge_case_values = {
            "result": [
                "TRUE",
                "fAlSe",
                "1.0",
                "-0.00",
                "2",
                "1.",
                "W",
                "true\n",
                "falſe",
            ],
            "teamid": ["0100", "-5", "1" * 18, "1" * 19, "1e2"],
        }
    rows = [
        dict(row)
        for _ in range(3)
        for row in generate_game(chance, f"G{chance.randrange(150, 170)}")
    ]
    for row in rows:
        row["notes"] = chance.choice(NOTES)
        row["kills"] = chance.choice([None, 1, -20])
        if chance.random() < 0.06:
            column = chance.choice(list(edge_case_values))
            row[column] = chance.choice(edge_case_values[column])
    header += chance.choice(
        [["notes", "kills"], ["", "kills", "kills", "Result"], ["notes"], []]
    )
    header = chance.choices([header, header + ["result"], header[1:]], [10, 1, 1])[0]
    line_ending = chance.choice(["\n", "\r\n"])
    quoting = chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    text = as_csv(
        rows,
        chance.sample(header, len(header)),
        lineterminator=line_ending,
        quoting=quoting,
    )
    variants = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + text,
        line_ending + text + line_ending,
        text.removesuffix(line_ending),
        text.replace(
            line_ending,
            f'{line_ending}short{line_ending}{line_ending}""{line_ending}',
            1,
        ),
    ]
    malformed = [None, "", text.split(line_ending)[0], text + '"left open']
    return {
        "file_id": file_id,
        "feed": feed,
        "received_at": _maybe_null(
            chance, SEASON_START + timedelta(hours=chance.randrange(3)), 0.2
        ),
        "content": chance.choice(malformed if chance.random() < 0.15 else variants),
    }


def _random_example(chance: random.Random, example_id: int) -> dict:
    picks = _random_draft(chance, CHAMPION_INDEXES)
    example = {
        "example_id": example_id,
        "league": chance.choice(["Ladder", "Ladder", "North", None]),
        "split": chance.choices(["train", "test", "Train", None], [14, 5, 1, 1])[0],
        "blue_champions": picks[:5],
        "red_champions": picks[5:],
        "result_binary": chance.choices([0, 1, 2, None], [15, 15, 1, 1])[0],
    }
    for team in ("blue_champions", "red_champions"):
        if chance.random() < 0.07:
            malformed = [None, [], picks, [*picks[:4], None], [1, *picks[:4]], [1]]
            example[team] = chance.choice(malformed)
    return example


def _random_requests(chance: random.Random) -> list[dict]:
    def random_champions(*sizes: int) -> list | None:
        return _maybe_null(
            chance,
            chance.choices([*CHAMPION_INDEXES, None, 1], k=chance.choice(sizes)),
            0.05,
        )

    def random_date() -> date | None:
        day = SEASON_START.date() + timedelta(days=chance.randrange(-3, 63))
        return chance.choices([day, None, date(1969, 12, 31)], [10, 5, 1])[0]

    requests = [
        {
            "request_id": request_id,
            "player_id": chance.choice([None, 1, 1, 1, 2, 3, chance.randrange(8, 500)]),
            "requested_at": _random_timestamp(chance),
            "allies": random_champions(0, 1, 2, 2, 3, 3, 4, 5, 6, 9),
            "enemies": random_champions(0, 0, 1, 1, 2, 3, 5, 9),
            "bans": (
                random_champions(0, 1, 3, 12)
                if request_id % 20
                else list(CHAMPIONS.values())
            ),
            "region": chance.choice([None, None, "europe", "kr", "pro", "KR"]),
            "tier": chance.choice([None, None, None, *TIERS, "none"]),
            "from_day": random_date(),
            "to_day": random_date(),
        }
        for request_id in range(200)
    ]
    return requests + chance.sample(requests, 20) + requests[1:2] * 100


def _make_model_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(5)
    # Multiples of 1/8 keep dot products exact in floating point, so ties match across engines.
    synergy = rng.integers(-1, 2, (len(CHAMPIONS), 125)) / 8
    neural = rng.normal(0, 1, (len(CHAMPIONS), 64))
    synergy[4], neural[4] = synergy[3], neural[3]
    vectors = [
        {
            "champion_idx": idx,
            "synergy_vec": list(synergy_vec),
            "neural_vec": list(neural_vec),
        }
        for idx, synergy_vec, neural_vec in zip(CHAMPIONS.values(), synergy, neural)
    ]
    units = [
        {
            "layer": layer,
            "unit": unit,
            "w": list(rng.normal(0, (3 / input_dim) ** 0.5, input_dim)),
            "bias": rng.normal(0, 0.1),
        }
        for layer, (input_dim, output_dim) in enumerate(
            pairwise([640, 256, 128, 64, 1])
        )
        for unit in range(output_dim)
    ]
    return {"champion_vectors": vectors, "dense_layers": units}
