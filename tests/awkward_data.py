"""A small dataset of all tables that covers the edge cases the library claims to support.

All data is synthetic, including the corrupt lines and documents. Keys are skewed: one listener,
one title and one play id each account for at least a third of their table. Timestamps tie, gaps
equal the session timeout exactly, and any non-key column may be null, empty or oddly formatted.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from earshot.schemas import (
    ALBUM,
    ARTIST,
    EPISODE,
    PLAY_COLUMNS,
    REQUIRED_PLAY_COLUMNS,
    SHOW,
    TRACK,
)
from earshot.sources.catalogs import CATALOG_KINDS
from earshot.sources.stored import SCHEMAS
from tests.helpers import to_arrow_table, at

LISTENERS = (
    ["shared"] * 9
    + [None] * 3
    + ["", "ana", "Ana", "ana ", "\U0001f3a7", "\uffee", "bo"]
)
RARE_TITLES = ["", "hit", "Caf\u00e9", "Cafe\u0301", "None", 'a "b"\tc', "Lost"]
TITLES = ["Hit"] * 8 + [None] * 3 + RARE_TITLES
ARTISTS = ["Band"] * 6 + [None, None, "", "band", *[f"Solo {n}" for n in range(10)]]
EPISODE_NAMES = [None] * 8 + ["Trailer", "Trailer", "", "Hit", "Unheard"]
PLATFORMS = [
    "android",
    "android",
    "android",
    "Android OS 9",
    " \tiOS 15",
    "\u00a0WebPlayer\u00a0(ws)",
    "web_player linux",
    "X-WebPlayer",
    "",
    " ",
    None,
    "NaN box",
    "a.b`c,d (1)",
    "\u00c9cran\u3000tv",
]
COUNTRIES = ["AR", "AU", "MX", "ES", "GB", "ZZ", "JP", "ar", "", None]
END_REASONS = (
    ["fwdbtn"] * 5 + ["trackdone"] * 4 + ["unknown", "FWDBTN", "fwdbtn ", "", None]
)
FLAG_VALUES = [True, True, False, False, False, None]
EPOCHS = [
    None,
    None,
    0,
    -1,
    1_700_000_000,
    9_223_372_036,
    -9_223_372_036,
    9_223_372_037,
    -(2**63),
]
GAP_SECONDS = [
    0,
    0,
    0.000001,
    5,
    20,
    200,
    300,
    900,
    1800,
    1800,
    1800.000001,
    3600,
    86_400,
    900_000,
]

INVALID_FIELD_VALUES = {
    "obs_id": ["", "NA", "x1", "1.0", " 1", "9223372036854775808"],
    "ts": [
        "pending",
        "2024-02-30T00:00:00Z",
        "2024-01-06",
        "2024-01-06T24:00:00",
        "null",
    ],
    "shuffle": ["yes", "1", " true", "#N/A"],
    "offline_timestamp": ["never", "1700000000.5", "1700000000000.0", " 5", "inf"],
}
UNPARSEABLE_BODIES = [
    "",
    "null",
    "[]",
    "<html></html>",
    '{"name": "Hit"',
    '{"name": "Hit"} x',
    '[{"name": "Hit"}]',
    "{'name': 'Hit'}",
    '{"name":"bad"}],"more":[1',
]
NAMELESS_BODIES = [
    "{}",
    '{"error": {"status": 404}}',
    '{"name": null, "a.b": 1, "a": {"b": null}}',
]
INVALID_BODIES = UNPARSEABLE_BODIES + NAMELESS_BODIES


def make_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    plays = _plays(rng, 760)
    existing_plays = plays[:560]
    new_plays = plays[560:640]
    test = [play for play in existing_plays if rng.random() < 0.2]
    train = [play for play in existing_plays if play not in test]
    tracks = [_make_track(rng, index) for index in range(70)]
    episodes = [_episode(rng, index) for index in range(12)]
    tables = {
        "train_plays": train,
        "test_plays": test,
        "play_feed": _make_feed(rng, existing_plays, new_plays),
        "log_lines": _make_log_lines(rng, plays[400:]),
        "track_docs": tracks,
        "episode_docs": episodes,
        "catalog_files": _make_catalog_files(rng, tracks, episodes),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every stored table as Parquet. Tables missing from `tables` are written empty."""
    schemas = SCHEMAS | {
        f"{kind.name}_docs": kind.stored_schema for kind in CATALOG_KINDS
    }
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_raw_files(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write `log_lines` and `catalog_files` as raw files under `logs/` and `catalog/`."""
    (output_dir / "logs").mkdir()
    for line in sorted(tables["log_lines"], key=lambda line: line["line_no"]):
        with open(
            output_dir / "logs" / line["file_name"], "a", encoding="utf-8"
        ) as log_file:
            print(line["line"], file=log_file)
    (output_dir / "catalog").mkdir()
    for file in tables["catalog_files"]:
        (output_dir / "catalog" / file["file_name"]).write_text(
            file["body"], encoding="utf-8"
        )
    return output_dir


def _plays(rng: random.Random, count: int) -> list[dict]:
    ids = sorted(rng.sample(range(-1000, 10**6), count - 2)) + [2**62, 2**63 - 1]
    last_ts: dict[str | None, datetime] = {}
    plays = []
    for index, play_id in enumerate(ids):
        listener = rng.choice([*LISTENERS, f"guest {index // 60}"])
        last_ts[listener] = last_ts.get(listener, at(0)) + timedelta(
            seconds=rng.choice(GAP_SECONDS)
        )
        edge_case_ts = rng.choice(
            [None, None, at(1800), datetime(1969, 12, 31, 23, 59, 59, 5, UTC)]
        )
        play = dict.fromkeys(PLAY_COLUMNS) | {
            "ts": edge_case_ts if rng.random() < 0.2 else last_ts[listener],
            "username": listener,
            "platform": rng.choice(PLATFORMS),
            "conn_country": rng.choice(COUNTRIES),
            "ip_addr": rng.choice([None, f"192.0.2.{rng.randrange(250)}"]),
            TRACK: rng.choice(TITLES),
            ARTIST: rng.choice(ARTISTS),
            ALBUM: rng.choice([None, "First", "Second"]),
            "track_uri": rng.choice([None, f"track:{rng.randrange(80)}"]),
            EPISODE: rng.choice(EPISODE_NAMES),
            SHOW: rng.choice([None, "Show"]),
            "episode_uri": rng.choice([None, None, "episode:1", "episode:99"]),
            "audiobook_title": rng.choice([None, None, "Book"]),
            "reason_end": rng.choice(END_REASONS),
            "shuffle": rng.choice(FLAG_VALUES),
            "offline": rng.choice(FLAG_VALUES),
            "offline_timestamp": rng.choice(EPOCHS),
            "incognito_mode": rng.choice([False, None]),
        }
        is_duplicate = plays and rng.random() < 0.05
        plays.append((plays[-1] if is_duplicate else play) | {"obs_id": play_id})
    return plays


def _make_feed(
    rng: random.Random, existing_plays: list[dict], new_plays: list[dict]
) -> list[dict]:
    update_overrides = [
        {},
        {},
        {"reason_end": None},
        {"ts": at(2700)},
        {"ts": None},
        {"username": "bo"},
        {"username": None},
        {ARTIST: "Renamed"},
        {"conn_country": "SG"},
    ]
    insert_overrides = [
        {},
        {},
        {"platform": "Toaster 2"},
        {TRACK: "New"},
        {"ts": at(3000)},
    ]
    rows = [
        play | rng.choice(update_overrides) for play in rng.sample(existing_plays, 90)
    ]
    rows += [play | rng.choice(insert_overrides) for play in new_plays]
    feed_rows = [row | {"sent_at": at(4e7 + rng.randrange(1000))} for row in rows]
    return feed_rows + rng.sample(feed_rows, 10) + [feed_rows[-1]] * 90


def _make_log_lines(rng: random.Random, plays: list[dict]) -> list[dict]:
    def format_field(play: dict, column: str) -> str:
        value = play.get(column)
        if column in INVALID_FIELD_VALUES and rng.random() < 0.04:
            return rng.choice(INVALID_FIELD_VALUES[column])
        if value is None:
            return rng.choice(["", "NA", '"N/A"', '""', "-1.#IND"])
        if isinstance(value, datetime):
            iso_with_offset = value.astimezone(
                timezone(timedelta(hours=-3, minutes=-30))
            ).isoformat()
            naive_ts = value.replace(tzinfo=None)
            return rng.choice(
                [iso_with_offset, str(naive_ts), f"{naive_ts.isoformat()}Z"]
            )
        text = str(value).upper() if value is True else str(value)
        needs_quotes = '"' in text or "\t" in text or rng.random() < 0.02
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    headers = {
        "train_data_a.txt": list(PLAY_COLUMNS),
        "train_data_B.txt": [
            "build",
            *rng.sample(PLAY_COLUMNS, len(PLAY_COLUMNS)),
            "",
            "build",
        ],
        "train_data_short.txt": [
            c for c in PLAY_COLUMNS if c not in ("ip_addr", "shuffle")
        ],
        "test_data 1+%.txt": list(reversed(REQUIRED_PLAY_COLUMNS)),
    }
    files = {"train_data_only_header.txt": ["\t".join(PLAY_COLUMNS)]}
    for name, header in headers.items():
        lines = [
            "\t".join(format_field(play, c) for c in header)
            for play in rng.sample(plays, 90)
        ]
        lines += [
            "",
            " ",
            "\t".join(header),
            lines[1] + "\tmore",
            "1\t2",
            *[lines[0]] * 45,
        ]
        rng.shuffle(lines)
        files[name] = ["\t".join(header), *lines]
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_track(rng: random.Random, index: int) -> dict:
    album = {
        "name": rng.choice(["First", None]),
        "type": rng.choice(["album", "", None]),
        "album_type": "single",
        "total_tracks": rng.choice([1, 12, None]),
        "release_date": rng.choice(
            ["1999-12-31", "2000", "0000", "0007-01", "199", "n/a", None]
        ),
        "available_markets": rng.choice([["AR"], [], None]),
    }
    track = {
        "file_name": f"api_track_{rng.choice('aB')}{index}.json",
        "name": rng.choice(TITLES[:-1]),
        "uri": rng.choice([None, "track:1", f"track:{index}", f"track:{index}"]),
        "duration_ms": rng.choice([None, -1, 59_999, 60_000, 200_000]),
        "disc_number": rng.choice([1, 2, None]),
        "track_number": index,
        "popularity": rng.choice([None, -3, 0, 19, 100]),
        "explicit": rng.choice(FLAG_VALUES),
        "is_local": rng.choice(FLAG_VALUES),
        "available_markets": rng.choice([["US", "AR"], [], None]),
        "artists": rng.choice(
            [
                None,
                [],
                [None],
                [{"id": "", "name": None}],
                [{"id": "b"}, {"name": "Band"}],
            ]
        ),
        "external_ids": rng.choice([None, {"isrc": ""}, {"isrc": f"code {index % 9}"}]),
        "album": rng.choice([album, album, None]),
    }
    # The last documents form one long chain, linked alternately by title and by ISRC.
    chain_overrides = {
        "name": f"Part {index // 2}",
        "artists": [{"id": "c", "name": "Chain"}],
        "external_ids": {"isrc": f"chain {(index + 1) // 2}"},
    }
    return track | chain_overrides if index >= 50 else track


def _episode(rng: random.Random, index: int) -> dict:
    show = {
        "name": "Show",
        "publisher": "Radio",
        "media_type": rng.choice(["audio", None]),
    }
    return {
        "file_name": f"api_episode_{index}.json",
        "name": rng.choice(["Trailer", "Trailer", "Hit", "", None]),
        "uri": f"episode:{index}",
        "type": "episode",
        "language": rng.choice(["es", "unknown", None]),
        "languages": rng.choice([["es", "en"], [], None]),
        "release_date": "2021",
        "release_date_precision": rng.choice(["year", "day"]),
        "duration_ms": rng.choice([3_600_000, None]),
        "explicit": rng.choice(FLAG_VALUES),
        "is_playable": rng.choice(FLAG_VALUES),
        "show": rng.choice([show, None]),
    }


def _make_catalog_files(
    rng: random.Random, tracks: list[dict], episodes: list[dict]
) -> list[dict]:
    undeclared_fields = {"extra": {"deep": {"deeper": 1}, "empty": {}}}
    overrides = [{}, {}, {"popularity": 1}, {"name": "Caf\u00e9"}, undeclared_fields]
    files = []
    for index, document in enumerate([*tracks[:50], *episodes]):
        fields = {key: value for key, value in document.items() if rng.random() < 0.95}
        fields.pop("file_name", None)
        body = json.dumps(
            fields | rng.choice(overrides),
            indent=rng.choice([None, 2]),
            ensure_ascii=index % 2 == 0,
        )
        stored_name = document["file_name"]
        name = rng.choice(
            [stored_name] * 3
            + [f"{stored_name}.new", stored_name.upper(), f"old_{stored_name}"]
        )
        is_invalid = index < len(INVALID_BODIES)
        files.append(
            {"file_name": stored_name, "body": INVALID_BODIES[index]}
            if is_invalid
            else {"file_name": name, "body": body}
        )
    return files
