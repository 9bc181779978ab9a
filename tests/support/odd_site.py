"""Generate a small synthetic site dataset with deliberately dirty data.

Values are sampled from small pools of edge cases, so ties, duplicates and boundaries are common.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from qavault.model.exports import EXPORT_DATE, EXPORTS, NUMBER, TEXT, TIMESTAMP, Export
from qavault.model.site import VAULT_TABLES
from qavault.sources.vault_dump import DUMP_TABLES
from tests.support.compare import sha256

ID_VALUES = [-1, 0, *range(1, 23), 2**53 + 1]
FOREIGN_KEY_VALUES = [
    *ID_VALUES,
    1,
    1,
    1,
    2,
    2,
    0,
    None,
    None,
    30,
    31,
    -7,
    100,
    99,
    9999,
]
TEXTS = [
    None,
    "",
    "NA",
    " NA ",
    "null",
    "none",
    "0",
    " ",
    "\u3000\t",
    "word",
    "Word",
    "\xa0word\n",
    "what is this?",
    "<code>x</code>",
    'say "hi", then\\',
    "a\r\nb\rc",
    "e\u0301 \U0001f600" * 20,
    "x" * 29 + " y",
    "long " * 200,
    '"',
    "\ufeff#",
    "\uff5e",
    "\U00010000",
]
TAG_LISTS = [
    None,
    "",
    "<NA>",
    "<>",
    "<a>",
    "<a><b>",
    "<a><a><b>",
    " <b><c++> ",
    "<A>< a>",
    "a",
    "<a><><c>",
    "<<a>><b<c>",
    "<a> <b>",
    "<null><d>",
    "<\uff5e><\U00010000>",
    "<e><f><g><a>",
    "><",
    "<" + "y" * 40 + ">",
    "<b>" + "<filler>" * 30 + "<cut-here-somewhere>",
]
TAG_NAMES = [
    None,
    "",
    "a",
    " a ",
    "b",
    "A",
    "c++",
    "null",
    "unused",
    "y" * 40,
    "\uff5e",
]
# The second timestamp falls in New York's daylight saving time (DST) gap.
BASE_TIMESTAMPS = [
    datetime(2021, 1, 31, 23, 30),
    datetime(2021, 3, 14, 2, 30),
    datetime(2023, 1, 1),
]
OFFSETS = [
    0,
    1e-6,
    -1e-6,
    0.005,
    1.005,
    1800,
    1800.000001,
    3600,
    3600.000001,
    86400,
    86401,
    3e6,
]
VERSION_OFFSETS = [
    -86400,
    0,
    1,
    2,
    3,
    21600,
    21601,
    86400,
    31 * 86400,
    99 * 86400,
    200 * 86400,
]
CSV_VALUES = {
    NUMBER: [
        "",
        "NA",
        "3.0",
        "-3.9",
        "12k",
        "1,204",
        " 4",
        "-0.5",
        "9007199254740993",
        "5\n",
    ]
    + ["9223372036854775808", "-9223372036854775808.7", *map(str, range(60))],
    TIMESTAMP: [
        "",
        "nan",
        "2024-02-30",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 ",
    ]
    + ["2024-02-29", "2024-03-10T02:30:00", "2024-01-05 10:11:12.123456"] * 5,
    TEXT: [text for text in TEXTS if text is not None],
}
VALUE_POOLS = {
    "posttypeid": [1, 1, 1, 2, 2, 2, 4, None],
    "votetypeid": [1, 2, 2, 3, 5, 8, 0, None],
    "linktypeid": [1, 3, 3, None],
    "acceptedanswerid": [None, None, None, None, 0, 5],
    "parentid": [*ID_VALUES[:8], None, 9999],
    "tags": TAG_LISTS,
    "tagname": TAG_NAMES,
    **dict.fromkeys(
        ("postid", "relatedpostid", "userid", "owneruserid"), FOREIGN_KEY_VALUES
    ),
}
EXTRA_ROWS = {"qa_posts": 60, "qa_comments": 400, "qa_votes": 200, "qa_badges": 80}


def generate_edge_case_site(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {}
    for export in EXPORTS:
        ids = [*ID_VALUES, *range(1000, 1000 + EXTRA_ROWS.get(export.table, 0))]
        tables[export.table] = [_random_row(rng, export, key) for key in ids]
        if export.updates_table:
            tables[export.updates_table] = _updates(rng, export)
    links = tables["qa_post_links"]
    links += links[:5] + [_random_row(rng, EXPORTS[-1], 1) for _ in range(45)]
    prices = [None, float("nan"), float("inf"), -3.9, 2.5, 2.0**63, -(2.0**63), 1e30]
    tables["customer"] = [{"c_custkey": key} for key in ID_VALUES]
    tables["orders"] = [
        {
            "o_orderkey": key,
            "o_custkey": customer_key,
            "o_orderstatus": rng.choice(TEXTS),
            "o_totalprice": rng.choice(prices),
            "o_orderdate": _random_timestamp(rng),
        }
        for key, customer_key in enumerate(FOREIGN_KEY_VALUES)
    ]
    tables["qa_csv_records"] = _random_csv_records(rng)
    for table_type, name in DUMP_TABLES.items():
        tables[name] = _random_corrupt_dump(rng, table_type)
    return tables


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))
    return timestamp if rng.random() > 0.1 else None


def _random_row(rng: random.Random, export: Export, key: int) -> dict:
    default_pools = {NUMBER: [None, 0, 1, 2, 5, 7, -3, 2**33], TEXT: TEXTS}
    row = {}
    for field in export.fields:
        pool = VALUE_POOLS.get(field.name) or default_pools.get(field.type)
        row[field.name] = rng.choice(pool) if pool else _random_timestamp(rng)
    return row | {"id": key}


def _updates(rng: random.Random, export: Export) -> list[dict]:
    """Generate updates with duplicates, timestamp ties and reverts; some may predate the export."""
    keys = [*ID_VALUES[:6], 30, 31, 32]
    states = {key: [_random_row(rng, export, key) for _ in range(3)] for key in keys}
    rows = []
    for update_id in range(-2, 70):
        exported_at = EXPORT_DATE + timedelta(seconds=rng.choice(VERSION_OFFSETS))
        state = rng.choice(states[rng.choice([*keys, 1, 1, 1])])
        rows.append(state | {"update_id": update_id, "exported_at": exported_at})
        if rng.random() < 0.5:
            rows[-1]["creationdate"] = exported_at - timedelta(
                seconds=rng.choice([0, 1, 86400])
            )
    return rows + rng.sample(rows, 10)


def _random_csv_records(rng: random.Random) -> list[dict]:
    records = [
        {"file_id": 0, "file_name": "other.csv", "header_line": "id", "record_text": ""}
    ]
    for file_id, export in enumerate(EXPORTS * 4, 1):
        fields = rng.sample(
            export.fields, len(export.fields) - rng.choice([0, 0, 1, 2])
        )
        header = ",".join(rng.choice([f.header, f.delivered_header]) for f in fields)
        file_metadata = {
            "file_id": file_id,
            "file_name": export.file_name,
            "header_line": header,
        }
        for _ in range(rng.choice([1, 25])):
            values = [rng.choice(CSV_VALUES[field.type]) for field in fields]
            values = rng.choice([values] * 8 + [values[:-1], [*values, ""]])
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(buffer, quoting=quoting).writerow(values)
            records.append(
                file_metadata | {"record_text": buffer.getvalue().removesuffix("\r\n")}
            )
    return [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]


def _random_corrupt_dump(rng: random.Random, table_type: type) -> list[dict]:
    """Generate vault rows with null, duplicate, orphaned and malformed keys and oversized text."""
    keys = [sha256(key).hex() for key in (*ID_VALUES[:6], 9999)]
    pools = {
        "binary": [*keys, *keys, keys[0].upper(), "", "no hash", None],
        NUMBER: [*ID_VALUES[:8], 9999, None],
        TIMESTAMP: [*BASE_TIMESTAMPS, *BASE_TIMESTAMPS, None],
        TEXT: TEXTS,
    }
    rows = [
        {"table_name": table.name}
        | {column.name: rng.choice(pools[column.type]) for column in table.columns}
        for table in VAULT_TABLES
        for _ in range(14 * isinstance(table, table_type))
    ]
    rows.append(rows[0] | {"table_name": "no vault table"})
    rng.shuffle(rows)
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
