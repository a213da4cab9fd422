"""Test that offsets are assigned in arrival order, regardless of how many tasks process a partition."""

import json
import random
from collections import defaultdict

import pytest

from eventloom.jobs.rekey import rekey_log
from eventloom.operators.feed import assign_offsets
from eventloom.sources.tables import read_table
from eventloom.streaming.publisher import start_mirror
from eventloom.streaming.runtime import StreamConfig
from tests.support import at, create_df, records, read_table_records, values


def test_published_offsets_follow_arrival_order_across_connections(spark):
    rng = random.Random(8)
    schema = {
        "log_partition": "int",
        "record_time": "timestamp",
        "connection_id": "bigint",
        "line_no": "bigint",
    }
    lines = [
        (0, at(seconds=rng.randrange(9)), connection_id, line_no)
        for connection_id in (1, 4095, 4096)
        for line_no in range(200)
    ]
    end_offsets_df = create_df(
        spark,
        [{"log_partition": 0, "next_offset": 50}],
        {"log_partition": "int", "next_offset": "bigint"},
    )
    result_df = assign_offsets(
        create_df(spark, [dict(zip(schema, line)) for line in lines], schema),
        end_offsets_df,
        20,
    )
    assert values(result_df, "log_offset", *schema) == [
        (50 + i, *line) for i, line in enumerate(sorted(lines))
    ]


def get_user_key(message):
    try:
        payload = json.loads(message["msg_value"].decode(), parse_constant=int)
        user_ids = (
            payload.get(field)
            for field in ("identifiant_utilisateur", "uid", "user_id")
        )
        user_id = next(user_id for user_id in user_ids if user_id not in (None, ""))
    except (AttributeError, ValueError, StopIteration):
        return message["msg_key"]
    return (
        user_id
        if isinstance(user_id, str)
        else json.dumps(user_id, separators=(",", ":"), ensure_ascii=False)
    ).encode()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rekey_partitions_by_user_and_preserves_order(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    for _ in range(2):
        output_rows = records(
            rekey_log(
                read_table(spark, data_dir, "raw_log"),
                str(tmp_path),
                4,
                rows_per_range=300,
            )
        )
    rekeyed_messages = {
        (row["old_partition"], row["old_offset"]): row for row in output_rows
    }
    source_messages = {
        (row["log_partition"], row["log_offset"]): row
        for row in read_table_records(data_dir, "raw_log")
    }
    running_max_times = {}
    partitions_by_key = defaultdict(set)
    entries_by_partition = defaultdict(list)
    for (partition, offset), message in sorted(source_messages.items()):
        rekeyed = rekeyed_messages[partition, offset]
        assert (rekeyed["msg_key"], rekeyed["msg_value"]) == (
            get_user_key(message),
            message["msg_value"],
        )
        running_max_times[partition] = max(
            running_max_times.get(partition, rekeyed["record_time"]),
            message["record_time"],
        )
        entries_by_partition[rekeyed["log_partition"]].append(
            (running_max_times[partition], partition, offset, rekeyed["log_offset"])
        )
        partitions_by_key[rekeyed["msg_key"]].add(rekeyed["log_partition"])
    assert all(
        len(partitions) == 1 for key, partitions in partitions_by_key.items() if key
    ) and entries_by_partition.keys() == {0, 1, 2, 3}
    assert all(
        [entry[-1] for entry in sorted(entries)] == list(range(len(entries)))
        for entries in entries_by_partition.values()
    )
    mirror_config = StreamConfig(
        f"{tmp_path}/raw_log", f"{tmp_path}/copy", f"{tmp_path}/progress"
    )
    assert start_mirror(spark, mirror_config).finish().count() == len(source_messages)
