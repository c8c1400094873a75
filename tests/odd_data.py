"""Generate a small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from short lists, so ties, exact duplicates and uids that recur across dates
are common. The data is skewed: a third of the rows share one uid.
"""

import csv
import io
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

from sparkmarts.queries.dataset import TABLE_SCHEMAS
from sparkmarts.schemas import EVENT_TAGS, EVENTS, IMPRESSIONS
from tests.support import write_parquet

FILES_PER_TABLE = 3

_EDGE_CASE_UIDS = [None, None, "", " ", " u1", "U2", "u3 ", "undefined"]
_TIMES = [
    f"2021-08-{day:02d} {hour}:00:00" for day in range(1, 11) for hour in ("00", "23")
]
_MALFORMED_TIMES = [None, "", "bad", "2021-02-30 10:00:00", "2021-08-08T10:00:00"]
_OUT_OF_RANGE_TIMES = [
    "1582-10-10 00:00:00",
    "1970-01-01 00:00:00",
    "9999-12-31 00:00:00",
]
_FIELD_VALUES = {
    "reg_time": _TIMES
    + _MALFORMED_TIMES
    + _OUT_OF_RANGE_TIMES
    + ["2021-08-08 12:30:59"] * 6,
    "fc_imp_chk": [None, -1, 0],
    "fc_time_chk": [None, 0, 7],
    "utmtr": [None, 3],
    "mm_dma": [None, 0, 0, 99, 501],
    "osname": [None, "iOS", " ios ", "NULL", "\tBSD", "Ünix"],
    "model": [None, "", "NaN", "A, B", "Pixel+7"],
    "hardware": [
        None,
        " ",
        "+",
        "Mobile+Phone",
        "mobile++phone",
        "Phone",
        "DESKTOP",
        "Tablet",
    ],
    "site_id": [
        None,
        " ",
        "none",
        "www.",
        "WWW.a.example",
        "www.www.b.example",
        "é.example",
    ]
    + [f"{name}.example" for name in "abcdefg"],
}
_TAGS = [*EVENT_TAGS, " FClick ", "fclick", "other", "fclick\u00a0", " ", None]
_FIRST_DELIVERY = datetime(2021, 8, 9)
_DELIVERY_INTERVAL = timedelta(hours=6)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "impressions": _reports(rng, 600),
        "ad_events": _events(rng, 400),
        "impression_feed": _add_ingestion_metadata(rng, _reports(rng, 300)),
        "event_feed": _add_ingestion_metadata(rng, _events(rng, 300)),
        "impression_lines": _to_csv_lines(_reports(rng, 180), IMPRESSIONS.names),
        "event_lines": _to_csv_lines(_events(rng, 180), EVENTS.names),
    }
    for name, rows in tables.items():
        rows_per_file = -(-len(rows) // FILES_PER_TABLE)
        for part in range(FILES_PER_TABLE):
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            write_parquet(
                path,
                rows[part * rows_per_file : (part + 1) * rows_per_file],
                TABLE_SCHEMAS[name],
            )
            # Set increasing modification times, since streaming reads the oldest file first.
            os.utime(path, (1_000 + part, 1_000 + part))


def _random_uid(rng: random.Random) -> str | None:
    regular_uid = f"u{rng.randrange(200)}"
    return rng.choices(
        ["placeholder", rng.choice(_EDGE_CASE_UIDS), regular_uid], [3, 1, 5]
    )[0]


def _reports(rng: random.Random, count: int) -> list[dict]:
    base_reports = [
        {
            "uid": _random_uid(rng),
            **{name: rng.choice(values) for name, values in _FIELD_VALUES.items()},
        }
        for _ in range(count * 2 // 3)
    ]
    near_duplicates = []
    for original in rng.sample(base_reports, count // 3):
        field = rng.choice(list(_FIELD_VALUES))
        near_duplicates.append({**original, field: rng.choice(_FIELD_VALUES[field])})
    return base_reports + near_duplicates


def _events(rng: random.Random, count: int) -> list[dict]:
    return [{"uid": _random_uid(rng), "tag": rng.choice(_TAGS)} for _ in range(count)]


def _add_ingestion_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add `ingestion_ts` and `source_file` to the rows, in ingestion order.

    Timestamps advance in six-hour steps, so they often fall exactly on a cutoff.
    """
    steps = sorted(rng.randrange(30) for _ in rows)
    return [
        {
            **row,
            "ingestion_ts": _FIRST_DELIVERY + step * _DELIVERY_INTERVAL,
            "source_file": f"f{step // 3}",
        }
        for row, step in zip(rows, steps)
    ]


def _to_csv_lines(rows: list[dict], columns: list[str]) -> list[tuple]:
    headers = {
        "plain.csv": ",".join(columns),
        "loud.csv": ", ".join(f'"{name.upper()}"' for name in columns),
        "extra.csv": ",".join([*columns, "note"]),
        "swapped.csv": ",".join(reversed(columns)),
        "short.csv": ",".join(columns[1:]),
    }
    malformed_lines = [
        "",
        " \t",
        ",",
        "#cut",
        "x,u5,1.0, 7,+3,99999999999,a,b,c,d",
        '"",u6' + ",1" * 11,
    ]
    lines = [("only_header.csv", 1, ",".join(columns)), ("no_first_line.csv", 2, "a,b")]
    for file_index, (file_name, header) in enumerate(headers.items()):
        buffer = io.StringIO()
        csv.DictWriter(buffer, columns).writerows(rows[file_index :: len(headers)])
        content = [header, *buffer.getvalue().splitlines(), *malformed_lines]
        lines += [
            (file_name, line_no, line) for line_no, line in enumerate(content, start=1)
        ]
    return lines
