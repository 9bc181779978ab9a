"""Test reading and staging CSV files. The malformed text is synthetic test data."""

import gzip
import random
from datetime import datetime
from itertools import permutations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from qavault.errors import ExportError
from qavault.model.exports import BADGES, COMMENTS, POSTS, Field
from qavault.plans.loading.staging import stage_csv
from qavault.runtime import materialize
from qavault.sources import csv_files, csv_splitting
from qavault.sources.csv_quoting import read_lines, summarize_blocks
from qavault.sources.files import HadoopFiles
from tests.support.compare import sort_rows, rows_of
from tests.support.sites import write_csv

SPECIAL_CHARS = [
    "a",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\0",
    "\ufeff",
    "#",
    "\U0001f600",
    "\x85",
]
BADGE_HEADER = "Id,UserId,Name,Date\n"


@pytest.fixture(params=["whole", "split"])
def reader(request, configure):
    """Configure Spark to read files in one block, or in small blocks that split many records."""
    if request.param == "split":
        configure({"spark.sql.files.maxPartitionBytes": "1000"})
    return request.param


def stage_csv_text(warehouse, tmp_path, export, text):
    path = tmp_path / export.file_name
    path.write_text(text)
    return stage_csv(warehouse, export, str(path)).rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips_exactly(warehouse, tmp_path, reader, line_end):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randint(1, 9))) for _ in range(800)
    ]
    texts[300:302] = ['line "one"\r\n\r\n' * 400, "x" * 3000]
    expected = list(zip(range(800), texts, reversed(texts)))
    rows = [dict(zip(("id", "text", "userdisplayname"), row)) for row in expected]
    fields = COMMENTS.pick("text", "id", "postid", "creationdate", "userdisplayname")
    path = write_csv(tmp_path / "comments.csv", COMMENTS, rows, fields, line_end)
    staged = stage_csv(warehouse, COMMENTS, path).rows
    assert rows_of(staged.select("id", "text", "userdisplayname")) == expected


def test_columns_are_mapped_by_each_files_header(warehouse, tmp_path, reader):
    csv_dir = tmp_path / "badges.csv"
    (csv_dir / "later").mkdir(parents=True)
    (csv_dir / "a.csv").write_text(
        "\ufeff" + BADGE_HEADER + "1,7.0,NA,2024-01-02\n\n2,8"
    )
    (csv_dir / "b [1].csv").write_bytes(
        b'"Date",Note,Name,UserId,Id\r\n,x,Gold,9,3\r\n'
    )
    (csv_dir / "later/c.csv.gz").write_bytes(
        gzip.compress(f"{BADGE_HEADER}4,,Tin,".encode())
    )
    (csv_dir / "only-header.csv").write_text(BADGE_HEADER)
    (csv_dir / "_SUCCESS").write_text("not data")
    assert rows_of(stage_csv(warehouse, BADGES, str(csv_dir)).rows) == [
        (1, 7, None, datetime(2024, 1, 2)),
        (2, 8, None, None),
        (3, 9, "Gold", None),
        (4, None, "Tin", None),
    ]


def test_posts_accept_either_header_spelling_and_nullify_malformed_dates(
    warehouse, tmp_path
):
    day = datetime(2020, 1, 2)
    canonical_fields = [Field(field.header, field.type) for field in POSTS.fields]
    csv_dir = tmp_path / "posts.csv"
    write_csv(
        csv_dir / "a.csv",
        POSTS,
        [dict(id=1, creationdate=day, lastactivitydate="soon")],
    )
    write_csv(
        csv_dir / "b.csv", POSTS, [dict(id=2, lastactivitydate=day)], canonical_fields
    )
    staged = stage_csv(warehouse, POSTS, str(csv_dir)).rows
    expected = sort_rows([(1, day, None), (2, None, day)])
    assert rows_of(staged.select("id", "creationdate", "lastactivitydate")) == expected


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("Id,Name\n1,a", "lacks the required columns Date, UserId"),
        ("id,UserId,Name,Date\n1,1,a,", "lacks the required columns Id"),
        (BADGE_HEADER + "1,1,a,2024-02-30", "Id 1 has a malformed Date"),
        (BADGE_HEADER + "1,12k,a,", "Id 1 has a malformed UserId"),
        (BADGE_HEADER + "1,1,a,,extra", "Id 1 has a surplus field"),
        ("", "nothing to read"),
    ],
)
def test_invalid_export_is_rejected(warehouse, tmp_path, reader, text, complaint):
    with pytest.raises(ExportError, match=complaint):
        stage_csv_text(warehouse, tmp_path, BADGES, text)
    assert warehouse.snapshot().tables() == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_detects_extra_fields_in_long_records(warehouse, tmp_path, reader, line_end):
    long_name = '"' + 'a ""b"", c\n' * 300 + '"'
    suffixes = [",,extra", ",", ""] * 10
    lines = [BADGE_HEADER.strip(), *(f"1,1,{long_name}{suffix}" for suffix in suffixes)]
    with pytest.raises(ExportError, match="has 10 bad records"):
        stage_csv_text(warehouse, tmp_path, BADGES, line_end.join(lines))


def test_unknown_columns_are_ignored_regardless_of_name(warehouse, tmp_path, reader):
    for extra in ("a.b,`c`", ",", "name,NAME"):
        staged = stage_csv_text(
            warehouse, tmp_path, BADGES, f"{extra},{BADGE_HEADER}x,y,1,2,Gold,"
        )
        assert rows_of(staged) == [(1, 2, "Gold", None)]


def test_quote_in_unquoted_field_is_literal(warehouse, tmp_path, reader):
    text = BADGE_HEADER + '1,1,5" disk,\n2,1,"two\nlines",\n3,1,8"" disk",\n'
    staged = stage_csv_text(warehouse, tmp_path, BADGES, text).select("id", "name")
    assert rows_of(staged) == [(1, '5" disk'), (2, "two\nlines"), (3, '8"" disk"')]


@pytest.mark.parametrize(
    "records, complaint",
    [
        ('1,1,,"a"b\n', "text after a closing quote"),
        ('1,1,,"open\n2,1,,b\n3,1,,c\n', "never closed"),
        ('1,1,,"open\n' + "2,1,,b\n" * 500, "never closed"),
        ('1,1,,"open\n' + "2,1,,b\n" * 500 + '3,1,,"c"\n', "an unclosed quote before"),
    ],
    ids=["trailing text", "unclosed", "unclosed for long", "closed by a later value"],
)
def test_malformed_quoting_is_rejected(warehouse, tmp_path, reader, records, complaint):
    with pytest.raises(ExportError, match=complaint):
        stage_csv_text(warehouse, tmp_path, BADGES, "Id,UserId,Date,Name\n" + records)


def test_well_formed_csv_round_trips(spark, tmp_path, reader):
    rng = random.Random(1)
    lines = [BADGE_HEADER]
    expected = []
    for row_id in range(3000):
        values, fields = [str(row_id)], [str(row_id)]
        for _ in range(rng.choice([3, 3, 3, 0, 1, 4, 5])):
            value = "".join(
                rng.choices([*SPECIAL_CHARS, '"', "\t"], k=rng.randrange(5))
            )
            must_quote = (
                value.startswith('"') or value.endswith("\r") or {*value} & {*",\n"}
            )
            quoted = '"' + value.replace('"', '""') + '"'
            fields.append(quoted if must_quote or rng.random() < 0.2 else value)
            values.append(value)
        lines.append(",".join(fields) + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]))
        expected.append([*values, *[None] * 4][:5])
    (tmp_path / "badges.csv").write_bytes("".join(lines).rstrip("\r\n").encode())
    result = csv_files.read_csv(
        spark, str(tmp_path), BADGES, str(tmp_path / "_scratch")
    )
    assert rows_of(result.rows.drop("layout")) == sort_rows(expected)


@pytest.mark.parametrize("later_block_size", ["700", "2000"])
def test_block_size_change_raises_instead_of_dropping_records(
    spark, tmp_path, configure, monkeypatch, later_block_size
):
    (tmp_path / "badges.csv").write_text(BADGE_HEADER + '1,1,"two\nlines",\n' * 400)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    stale_summary = materialize(summarize_blocks(read_lines(spark, str(tmp_path))))
    monkeypatch.setattr(csv_splitting, "summarize_blocks", lambda lines: stale_summary)
    configure({"spark.sql.files.maxPartitionBytes": later_block_size})
    # Spark wraps the error if it is raised in several stages at once.
    with pytest.raises((PySparkException, Py4JJavaError), match="run the load again"):
        csv_splitting.reassemble_records(read_lines(spark, str(tmp_path))).collect()


def test_many_mixed_layout_files_are_read_only_on_executors(
    spark, tmp_path, monkeypatch
):
    headers = list(permutations(["Id", "UserId", "Name", "Date"]))[::3]
    for file_index in range(200):
        values = {
            "Id": str(file_index),
            "UserId": "7",
            "Name": f"n{file_index}",
            "Date": "",
        }
        header = headers[file_index % len(headers)]
        lines = (",".join(header), ",".join(values[name] for name in header))
        (tmp_path / f"part {file_index}%.csv").write_text("\n".join(lines))
    monkeypatch.delattr(HadoopFiles, "read")
    monkeypatch.delattr(HadoopFiles, "data_files")
    result = csv_files.read_csv(
        spark, str(tmp_path), BADGES, str(tmp_path / "_scratch")
    )
    assert len(result.layouts) == len(headers)
    expected = sort_rows((str(n), "7", f"n{n}", "", None) for n in range(200))
    assert rows_of(result.rows.drop("layout")) == expected
