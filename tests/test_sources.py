"""Tests for CSV files and stored tables."""

import csv
import math
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventloom.sources.csv_files import create_csv_writer, read_csv
from eventloom.sources.stored import TOMBSTONE_COLUMN, KeyedTable, StoredTable
from tests.support import assert_same_rows, at, create_df, records, values


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    tokens = [*'",\\\n\r \t#\x00\ufeff\u2028é🛰', "\r\n", "\\N", "NULL", '""', "x"]
    texts = [
        None,
        "",
        "y" * 200_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(4000)),
    ]
    numbers = [None, -0.0, 0.1 + 0.2, 5e-324, math.nan, math.inf, -math.inf]
    columns = {
        "first": "string",
        "number": "double",
        "time": "timestamp",
        "last": "string",
    }
    rows = [
        dict(
            first=first_text,
            number=rng.choice(numbers),
            time=rng.choice([None, at(microseconds=-1)]),
            last=last_text,
        )
        for first_text, last_text in zip(texts, reversed(texts))
    ] + [dict.fromkeys(columns)]
    create_csv_writer(create_df(spark, rows, columns)).save(f"{tmp_path}/csv")
    assert_same_rows(records(read_csv(spark, f"{tmp_path}/csv", columns)), rows)

    stdlib_values = []
    for path in Path(tmp_path, "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv.field_size_limit(1 << 20)
            stdlib_values += [row["first"] for row in csv.DictReader(csv_file)]
    assert sorted(stdlib_values) == sorted(row["first"] or "" for row in rows)


def test_stored_table_reads_latest_snapshot_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), {"id": "bigint"})
    assert values(table.read(), "id") == []
    table.append(spark.range(0, 1))
    table.replace(spark.range(1, 2))
    table.append(spark.range(2, 3), 10)
    table.append(spark.range(3, 4), 10)
    assert values(table.read(), "id") == [1, 2]
    assert values(table.read(before=1), "id") == [0]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100).filter(F.isnull(F.assert_true(F.col("id") < 99)))
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    columns = {"key": "string", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), ["key"], columns, compact_every=3)
    rng, latest_by_key = random.Random(6), {}
    for batch_id in range(7):
        keys = rng.sample([None, *"abcd"], 3)
        changes = [
            {"key": key, "value": batch_id, TOMBSTONE_COLUMN: rng.random() < 0.3}
            for key in keys
        ]
        for _ in range(2):
            table.upsert(
                create_df(spark, changes, {**columns, TOMBSTONE_COLUMN: "boolean"}),
                batch_id,
            )
        latest_by_key.update({change["key"]: change for change in changes})
        expected = [
            {name: change[name] for name in columns}
            for change in latest_by_key.values()
            if not change[TOMBSTONE_COLUMN]
        ]
        assert_same_rows(records(table.read()), expected)
    assert table.changes.current_writes() == ["snapshot-5", "batch_id=6"]
