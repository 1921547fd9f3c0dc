"""Small input tables for the tests. All ids, titles and corrupted values are synthetic."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tastelab.plans.listening import GUEST_ACCOUNT
from tastelab.sources.schemas import MOMENT_ATTRIBUTES, SCHEMAS

FILES_PER_TABLE = 3

EDGE_CASE_COUNTS = [
    *(
        None,
        "",
        "  ",
        "\t",
        " 7 ",
        "\t12\n",
        "\x0b9\x0c",
        "007",
        "+30",
        "0",
        "-1",
        "-60",
    ),
    *(
        "+",
        "--1",
        "5.5",
        "9.",
        "1e3",
        "2,000",
        '"4"',
        "abc",
        "NULL",
        "\\N",
        "１２",
        "\x0110",
    ),
    *("10\xa0", "1 0", "3000000000", "9223372036854775808", "0" * 30 + "11"),
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "padded ",
    "É",
    "￮",
    "\U0001f3b5",
    'a,"b"\\',
    "a\r\nb\tc",
    "x" * 2000,
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "NaN",
        "nan",
        "Infinity",
        "?",
        "xx",
        "1.5d",
        "0x10",
        "1_0",
        "１",
        "1.5\t",
        ".",
    ),
    *(
        "1e",
        " 2.5 ",
        "+.5",
        "5.",
        "-0",
        "4.1e-06",
        "5.127E+08",
        "0.0000000005",
        "-0.0000000015",
    ),
    *(
        "1234567890.5",
        "999999999.9999999995",
        "1e9",
        "1e400",
        "0e99",
        "1e-400",
        "1e+003",
    ),
]
GENRES = ["Electronic", "Guitar_Pop", "Guitar_Pop", "Guitar_Pop", "Jazz", "Soul"]
EDGE_CASE_GENRES = [
    None,
    "",
    "electronic",
    "Electronic ",
    "Électronique",
    "￮",
    "\U0001f3b5",
]


def song(number: int) -> str:
    return f"SO{number:016d}"


def make_track_id(number: int) -> str:
    return f"TR{number:016d}"


def make_report_line(song_id: str, track_id: str) -> str:
    return f"ERROR: <{song_id} {track_id}> Some Band  -  A Title  !=  Other Band  -  B Title"


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all nine input tables as multi-file Parquet datasets; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE], to_arrow_schema(schema)
            )
            pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(data_dir)


def make_catalogue() -> list[tuple]:
    feature_sets = {
        "moments": [
            *((name, "real") for name in reversed(MOMENT_ATTRIBUTES.values())),
            ("TRACKID", "string"),
        ],
        "Bands/ä *": [
            *(("band.1", "NUMERIC"), ("Band.1", "NUMERIC"), ("note, `x`", "STRING")),
            *(("line_id", "real"), (' "flat" ', "real"), ("clip_name", "STRING")),
        ],
        "draft": [
            ("band.1", "real"),
            ("pitch", "Real"),
            ("", "real "),
            ("track_id", "string"),
        ],
        "ids_only": [("track_id", "string")],
        "undelivered": [("band.1", "real"), ("track_id", "string")],
    }
    return [
        (name, position, *attribute)
        for name, attributes in feature_sets.items()
        for position, attribute in enumerate(attributes, start=1)
    ]


def _make_triplets(rng: random.Random) -> list[tuple]:
    def sample_play_count() -> str:
        return str(rng.choice([1, 2, 6, 7, 9, 10, 12, 25, 100]))

    rows = [
        (f"user{rng.randrange(40)}", song(rng.randrange(30)), sample_play_count())
        for _ in range(400)
    ]
    rows += [
        (GUEST_ACCOUNT, song(rng.randrange(30)), sample_play_count())
        for _ in range(200)
    ]
    rows += [(GUEST_ACCOUNT, song(7), "11")] * 300
    rows += [
        (f"user{rng.randrange(40)}", song(1), sample_play_count()) for _ in range(60)
    ]
    rows += [
        (f"user{n}", song(n), play_count)
        for n, play_count in enumerate(EDGE_CASE_COUNTS)
    ]
    rows += [
        (user_id, song_id, sample_play_count())
        for user_id in EDGE_CASE_IDS
        for song_id in (*EDGE_CASE_IDS[:7], song(1))
    ]
    rows += [
        (None, None, None),
        ("unreadable", song(99), "?"),
        ("negative", song(98), "-1"),
    ] * 2
    return rows


def _make_moments(rng: random.Random) -> list[tuple]:
    def sample_features() -> list:
        base = rng.randrange(1, 60)
        numbers = [
            Decimal(base) / 100,
            Decimal(-3 * base + rng.randrange(5)),
            Decimal("0.1"),
        ]
        numbers += [
            Decimal(rng.randrange(1, 40)).scaleb(n) for n in (-9, 5, -2, 0, 2, 4, 7)
        ]
        return [None if rng.random() < 0.01 else number for number in numbers]

    id_formats = ["'{}'", "'{}'", "{}", " '{}' ", "''{}''", "' {} '"]
    rows = [
        (rng.choice(id_formats).format(make_track_id(n)), *sample_features())
        for n in range(150)
    ]
    rows += [(f"'{make_track_id(3)}'", *sample_features()) for _ in range(40)]
    rows += [(f"'{make_track_id(4)}'", *sample_features())] * 50
    rows += [
        (track_id, *sample_features())
        for track_id in (*EDGE_CASE_IDS, "''", "TR'00", make_track_id(5).lower())
    ]
    rows += [
        (f"'{make_track_id(6)}'", *[None] * 10),
        (f"'{make_track_id(7)}'", 0, 0, Decimal("0.1"), *[0] * 7),
    ]
    return rows


def _make_labels(rng: random.Random, first: int, hot_track: int) -> list[tuple]:
    def sample_genre(number: int) -> str:
        return (
            GENRES[number % len(GENRES)] if rng.random() < 0.8 else rng.choice(GENRES)
        )

    rows = [
        (make_track_id(n), sample_genre(n))
        for n in range(170)
        if n >= first or n in (3, 4, 6, 7, 20, 21, 22)
    ]
    rows += [(make_track_id(hot_track), rng.choice(GENRES)) for _ in range(25)]
    rows += [(make_track_id(30 + n), genre) for n, genre in enumerate(EDGE_CASE_GENRES)]
    return (
        rows + [(track_id, "Jazz") for track_id in EDGE_CASE_IDS] + [(None, None)] * 25
    )


def _make_feature_lines(rng: random.Random) -> list[tuple]:
    def make_moments_line(track_id: str, first: str = "") -> str:
        return ",".join(
            [first or "1", *(f"{rng.uniform(0, 9):.4g}" for _ in range(9)), track_id]
        )

    def make_bands_line(number: int) -> str:
        level = rng.random() + (number % len(GENRES) == 0)
        return f"{level:.12f},{-level + rng.random() / 20:.4e},mono,{number},0.1,'{make_track_id(number)}'"

    lines = [
        ("moments", make_moments_line(f"'{make_track_id(n % 45 + 130)}'"))
        for n in range(60)
    ]
    lines += [
        ("moments", make_moments_line(f"'{make_track_id(3)}'", raw_value))
        for raw_value in EDGE_CASE_NUMBERS
    ]
    lines += [
        ("moments", make_moments_line(raw_id))
        for raw_id in ("", "''", "' '", f" ''{make_track_id(4)}'' ,extra,")
    ]
    lines += [("moments", text) for text in ("", "   ", "\t", "1,2", ",,,,,,,,,,")]
    lines += [("Bands/ä *", make_bands_line(n)) for n in (*range(120), 5, 5)]
    lines += [("draft", f"{n},1,{'9' * 50},{make_track_id(n)}") for n in range(20, 24)]
    lines += [("ids_only", make_track_id(n)) for n in range(10, 70)]
    lines += [("stray", f"{'9' * 25},NaN,,x"), ("stray", "-2,3"), ("blank", " ")]
    return [(3 * n, *line) for n, line in enumerate(lines)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with nulls, duplicates, hot keys, special characters and malformed numbers."""
    rng = random.Random(7)
    mismatches = [
        make_report_line(song(n), make_track_id(n)) for n in (1, 1, 2, 3, 4, 500)
    ]
    mismatches += [
        make_report_line(song(2), make_track_id(9)),
        make_report_line(song(5), make_track_id(5)).lower(),
    ]
    mismatches += [
        "",
        "ERROR:",
        f"ERROR: <{song(6)}",
        " " + make_report_line(song(8), make_track_id(8)),
    ]
    mismatches += [
        f"\U0001f3b5RROR: <{song(9)} {make_track_id(9)}>",
        "ERROR: < padded ",
        "ERROR: <É",
    ]
    accepted = [make_report_line(song(n), make_track_id(n)) for n in (2, 3, 3, 10)]
    accepted += [
        make_report_line(song(4), make_track_id(0)),
        f"ERROR: <{song(6)}  ",
        "",
        "---",
        "# a note",
    ]
    tables = {
        "triplets": _make_triplets(rng),
        "mismatches": [(line,) for line in mismatches],
        "accepted_matches": [(line,) for line in accepted],
        "attribute_catalogue": make_catalogue(),
        "feature_lines": _make_feature_lines(rng),
        "moment_features": _make_moments(rng),
        "track_genres": _make_labels(rng, first=10, hot_track=20),
        "track_top_genres": _make_labels(rng, first=25, hot_track=21),
        "track_styles": _make_labels(rng, first=90, hot_track=22),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
