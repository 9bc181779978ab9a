"""Compare the skew-resistant operators with brute-force implementations on random data."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest

from qavault.operators.quantiles import exact_quantiles
from qavault.operators.timeline import (
    as_of_join,
    as_of_snapshots,
    merge_sessions,
    build_validity_periods,
)
from tests.support.compare import assert_rows
from tests.support.small_site import at_minute

# Key 0 is a hot key with many rows per time bucket; the last key has gaps spanning many buckets.
ROWS_PER_KEY = {0: 900, 1: 120, 2: 25, 3: 4, 4: 1}


@pytest.fixture
def chance():
    return random.Random(7)


def generate_random_timestamps(chance, count):
    return [
        at_minute(10 * step) for step in sorted(chance.sample(range(-500, 1000), count))
    ]


def test_build_validity_periods(spark, chance):
    versions, expected = [], []
    for key, count in ROWS_PER_KEY.items():
        values = chance.choices(["a", "b", None], weights=[12, 1, 1], k=count)
        history = list(zip(generate_random_timestamps(chance, count), values))
        versions += [(key, *version) for version in history]
        starts = [
            next(run)
            for _, run in itertools.groupby(history, lambda version: version[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, time, end, value) for (time, value), end in zip(starts, ends)
        ]
    chance.shuffle(versions)
    df = spark.createDataFrame(versions, "key int, time timestamp_ntz, value string")
    assert_rows(build_validity_periods(df, "key", "time", ["value"]), expected)


@pytest.fixture
def versions(chance):
    """Return (key, since, number) rows, including timestamp ties within a key."""
    key_times = [
        (key, t)
        for key, n in ROWS_PER_KEY.items()
        for t in generate_random_timestamps(chance, n)
    ]
    return [
        (*row, number)
        for number, row in enumerate(key_times + chance.sample(key_times, 200))
    ]


def get_version_as_of(versions, key, time):
    candidates = [
        row[1:] for row in versions if time and row[0] == key and row[1] <= time
    ]
    return max(candidates, default=(None, None))


def test_as_of_join(spark, chance, versions):
    keys = [*ROWS_PER_KEY, 99, None]
    events = [
        (key, time)
        for key in keys
        for time in [None, *generate_random_timestamps(chance, 60)]
    ] * 2
    joined_df = as_of_join(
        spark.createDataFrame(events, "key int, time timestamp_ntz"),
        spark.createDataFrame(versions, "key int, since timestamp_ntz, number int"),
        "key",
        "time",
        ["since", "number"],
    )
    assert_rows(
        joined_df, [(*event, *get_version_as_of(versions, *event)) for event in events]
    )


def test_as_of_snapshots(spark, chance, versions):
    snapshot_times = generate_random_timestamps(chance, 12)
    df = spark.createDataFrame(versions, "key int, since timestamp_ntz, number int")
    as_of_rows = [
        (key, *get_version_as_of(versions, key, ts), ts)
        for key in ROWS_PER_KEY
        for ts in snapshot_times
    ]
    result = as_of_snapshots(df, "key", ["since", "number"], snapshot_times[::-1])
    assert_rows(result, [row for row in as_of_rows if row[1]])


def test_merge_sessions(spark, chance):
    max_gap = timedelta(minutes=30)
    partial_sessions = []
    expected = []
    for key, count in ROWS_PER_KEY.items():
        for start in generate_random_timestamps(chance, count // 3 + 1):
            end = start + timedelta(minutes=chance.choice([0, 0, 0, 10, 200]))
            partial_sessions.append((key, start, end, 2))
            if (
                expected
                and expected[-1][0] == key
                and start - expected[-1][2] <= max_gap
            ):
                expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 2
            else:
                expected.append([key, start, end, 2])
    schema = (
        "key int, session_start timestamp_ntz, session_end timestamp_ntz, events int"
    )
    df = spark.createDataFrame(partial_sessions, schema)
    assert_rows(merge_sessions(df, "key", "events", max_gap), expected)


def test_exact_quantiles(spark, chance):
    groups = {
        "single": [5],
        "pair": [1, 10**15],
        "ties": [3] * 50 + [4] * 50,
        "one bucket": [10**12 + chance.randrange(500) for _ in range(999)],
        "wide": [
            int(chance.choice([-1, 1]) * 2 ** chance.uniform(-1, 50))
            for _ in range(1000)
        ],
    }
    quantiles = {"min": 0, "third": 1 / 3, "median": 0.5, "p90": 0.9, "max": 1}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*rows, ("only null", None)], "name string, value bigint"
    )
    expected = [
        (name, *np.quantile(v, list(quantiles.values()))) for name, v in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["name"], "value", quantiles), expected)
