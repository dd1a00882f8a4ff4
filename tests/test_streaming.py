"""Tests for streaming jobs under restarts, replays and out-of-order data.

The malformed records are synthetic test data.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pitwall import filesystem
from pitwall.sources.lake import Lake
from pitwall.sources.raw_zone import stream_dataset
from pitwall.specs import LAP_TIMES
from pitwall.streaming import runtime
from pitwall.streaming.archive import RecordArchive
from pitwall.streaming.consumer import LapStore
from pitwall.streaming.file_log import FileLog
from pitwall.streaming.monitoring import DriverSessions, LapChanges, MissingLaps
from pitwall.streaming.producer import MessageStream
from pitwall.streaming.queries import stream_publish_lap_files
from pitwall.streaming.race_tables import PersonalBests
from tests.support import (
    NOON,
    append_rows,
    assert_matches_sql_definition,
    assert_rows_equal,
    delivery,
    make_delivery_record,
    run_sql,
    session_settings,
    table,
    measure_resource_usage,
    write_files,
)


def read_table_rows(data_dir, name):
    return run_sql(data_dir, f"SELECT * FROM {name}").to_pylist()


def read_delivery_stream(spark, lake_dir):
    return runtime.stream_table(Lake(spark, str(lake_dir)), "lap_deliveries")


def lap(number, **fields):
    return make_delivery_record(
        {"race_id": "1", "driver_id": "2", "lap": str(number), **fields}
    )


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
@pytest.mark.parametrize(
    ("job_type", "column", "expected"),
    [(DriverSessions, "records", [(3,)]), (LapChanges, "version", [(1,), (2,), (3,)])],
)
def test_batch_retry_is_idempotent(
    spark, tmp_path, monkeypatch, job_type, column, expected, stored_before_the_stop
):
    records = [lap(1, time="a"), lap(1, time="b"), lap(1, time="a")]
    append_rows(tmp_path, "lap_deliveries", [delivery(1, records)])
    job = job_type(spark, str(tmp_path / "job"))
    original_commit = job.table.commit

    def fail_commit(*args):
        if stored_before_the_stop:
            original_commit(*args)
        raise OSError("cluster went down")

    monkeypatch.setattr(job.table, "commit", fail_commit)
    with pytest.raises(StreamingQueryException, match="cluster went down"):
        job.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    restarted_job = job_type(spark, str(tmp_path / "job"))
    restarted_job.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    assert_rows_equal(restarted_job.read().select(column), expected)


def test_late_lap_splits_gap_in_running_query(spark, tmp_path):
    missing_laps = MissingLaps(spark, str(tmp_path / "job"))
    append_rows(tmp_path, "lap_deliveries", [delivery(1, [lap(0), lap(2), lap(8)])])
    query = missing_laps.start(
        read_delivery_stream(spark, tmp_path), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(missing_laps.read(), [(1, 2, 1, 1, 1), (1, 2, 3, 7, 5)])
        append_rows(
            tmp_path, "lap_deliveries", [delivery(2, [lap(1), lap(5)], delay=10**6)]
        )
        query.processAllAvailable()
        assert_rows_equal(missing_laps.read(), [(1, 2, 3, 4, 2), (1, 2, 6, 7, 2)])
    finally:
        query.stop()


def test_late_lap_is_flagged_race_best_without_rewriting_other_drivers(spark, tmp_path):
    personal_bests = PersonalBests(spark, str(tmp_path / "job"))
    records = [
        lap(1, driver_id=str(n), milliseconds=str(900 - 100 * n)) for n in (1, 2, 3)
    ]
    for batch in (
        delivery(2, records),
        delivery(1, [lap(1, driver_id="4", milliseconds="700")]),
    ):
        append_rows(tmp_path, "lap_deliveries", [batch])
        personal_bests.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    flags_df = personal_bests.read().select("driver_id", "is_race_best")
    assert_rows_equal(flags_df, [(1, False), (2, False), (3, True), (4, True)])
    assert_rows_equal(personal_bests.table.keys_written(since=1), [(1, 4)])


def test_dst_transition_does_not_split_driver_session(spark, tmp_path):
    before_dst = (datetime(2025, 3, 30, 0, 59, tzinfo=UTC) - NOON).total_seconds()
    batches = [delivery(n, [lap(n)], sent=before_dst + 120 * n) for n in range(2)]
    append_rows(tmp_path, "lap_deliveries", batches)
    sessions = DriverSessions(spark, str(tmp_path / "job"))
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Rome"}):
        sessions.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    assert_rows_equal(sessions.read().select("records"), [(2,)])


def test_delivery_fails_from_first_invalid_record_onward(spark, tmp_path):
    batches = [
        delivery(
            1, [lap(1, time="old"), make_delivery_record(b"\xff"), lap(2), lap("")]
        ),
        delivery(2, [lap(1, remark="kept")]),
    ]
    append_rows(tmp_path, "lap_deliveries", batches)
    store = LapStore(spark, str(tmp_path / "store"))
    store.start(read_delivery_stream(spark, tmp_path)).awaitTermination()

    assert_rows_equal(store.read(), [("1", "2", "1", None, None, None)])
    assert '"remark": "kept"' in store.table.read().first().message
    assert_rows_equal(store.failed_deliveries(), [(1, 1, "bad_utf8", 3)])
    errors = {1: "bad_utf8", 2: "after_failure", 3: "missing_key"}
    assert_rows_equal(
        store.unstored.read(),
        [
            (1, i, error, batches[0]["records"][i]["kinesis"]["data"])
            for i, error in errors.items()
        ],
    )


def test_undecodable_records_are_quarantined_with_raw_data(spark, tmp_path):
    append_rows(
        tmp_path, "lap_deliveries", [delivery(1, [lap(1), {"kinesis": {"data": "*?"}}])]
    )
    archive = RecordArchive(spark, str(tmp_path / "archive"))
    archive.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    assert_rows_equal(
        archive.quarantine().drop("received_at"), [(1, 1, "bad_base64", "*?")]
    )


def test_producer_and_consumer_resume_with_out_of_order_lines(
    spark, awkward_dir, tmp_path
):
    shuffled_rows = read_table_rows(awkward_dir, "lap_feed")
    for part in range(3):
        append_rows(tmp_path, "lap_feed", shuffled_rows[part::3])
        stream = MessageStream(spark, str(tmp_path / "streams"), "laps")
        stream.publish(str(tmp_path / "lap_feed")).awaitTermination()
        store = LapStore(spark, str(tmp_path / "store"))
        store.start_from_messages(stream.subscribe()).awaitTermination()
    assert_matches_sql_definition(stream.read(), awkward_dir, "stream_publish")
    assert_matches_sql_definition(store.read(), awkward_dir, "lap_stream_end_to_end")
    assert_rows_equal(
        store.unstored.read().select("reason").distinct(), [("missing_key",)]
    )


def test_message_cap_is_enforced_across_batches_and_restarts(spark, tmp_path):
    stream = MessageStream(spark, str(tmp_path), "trial")
    for lines in (
        [(3, "c"), (2, " "), (1, "a")],
        [(9, "z"), (7, "y"), (8, "x")],
        [(0, "late")],
    ):
        append_rows(tmp_path, "lap_feed", table("line_no line", *lines))
        stream.publish(
            str(tmp_path / "lap_feed"), ["race_id"], cap=3
        ).awaitTermination()
    assert_rows_equal(stream.read().drop("message"), [(1, "a"), (3, "c"), (7, "y")])


def test_running_capped_query_publishes_earliest_lines_of_new_file(spark, tmp_path):
    stream = MessageStream(spark, str(tmp_path), "trial")
    feed_path = str(tmp_path / "lap_feed")
    append_rows(tmp_path, "lap_feed", table("line_no line", (1, "a"), (2, "b")))
    query = stream.publish(feed_path, cap=3, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_rows(
            tmp_path, "lap_feed", table("line_no line", (9, "z"), (7, "y"), (8, "x"))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stream.publish(feed_path, cap=3).awaitTermination()
    assert_rows_equal(stream.read().select("line_no"), [(1,), (2,), (7,)])


@pytest.mark.parametrize("moves_before_the_stop", [0, 2])
def test_interrupted_batch_is_appended_exactly_once(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    log = FileLog(spark, str(tmp_path))
    batch_df = spark.range(0, 8, 1, 4)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        moves = iter([filesystem.move] * moves_before_the_stop)
        patch.setattr(filesystem, "move", lambda *args: next(moves)(*args))
        log.append(batch_df, 0)
    for _ in range(2):
        log.append(batch_df.repartition(3), 0)
    assert_rows_equal(log.read("id bigint"), [(n,) for n in range(8)])


def test_csv_files_are_published_once_and_in_order(spark, tmp_path):
    large_csv = "\r\n".join("" if n % 100 == 0 else str(n) for n in range(1, 3_001))
    file_batches = [
        {"m/b.csv": large_csv, "m/a é.csv": "x", "m/_c": "x", "_d/e": "x"},
        {"a.csv": "\ny\n"},
        {},
    ]
    stream = MessageStream(spark, str(tmp_path), "laps")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        for files in file_batches:
            stream.publish_files(
                write_files(tmp_path / "in", files), ["race_id"]
            ).awaitTermination()
    published_rows = stream.read_with_origin().orderBy("line_no").collect()
    assert len({row.line_no for row in published_rows}) == len(published_rows)
    assert [
        (row.source_key, row.source_line, row.partition_key) for row in published_rows
    ] == [
        ("m/a é.csv", 1, "x"),
        *(("m/b.csv", n, str(n)) for n in range(1, 3_001) if n % 100),
        ("a.csv", 2, "y"),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_lap_file_messages_match_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = stream_publish_lap_files(spark, data_dir)
    assert_matches_sql_definition(
        published_df.drop("sequence_no"), data_dir, "lap_file_messages"
    )
    seq_nos = [
        row.sequence_no
        for row in published_df.orderBy("source_key", "line_no").collect()
    ]
    assert seq_nos == sorted(set(seq_nos))


def test_replay_recovers_valid_records_and_consumer_resumes(spark, tmp_path):
    trailing_records = [lap(2, time="new"), lap(""), lap(3), lap(4, time="stale")]
    batches = [
        delivery(1, [lap(1), lap(2), make_delivery_record(b"{"), *trailing_records]),
        delivery(2, [lap(4)]),
    ]
    append_rows(tmp_path, "lap_deliveries", batches)
    store = LapStore(spark, str(tmp_path / "store"))
    store.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    laps = [("1", None), ("2", "new"), ("3", None), ("4", None)]
    for outcomes in (["kept", "replaced", "added", "kept"], ["kept"] * 4):
        expected = [
            (*row, outcome) for row, outcome in zip(laps, outcomes, strict=True)
        ]
        assert_rows_equal(store.replay().select("lap", "time", "outcome"), expected)
    assert_rows_equal(
        store.unstored.read().select("reason"), [("bad_json",), ("missing_key",)]
    )

    append_rows(tmp_path, "lap_deliveries", [delivery(3, [lap(5)])])
    store.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    assert_rows_equal(store.read().select("lap", "time"), [*laps, ("5", None)])


def test_replay_uses_single_lookup_with_malformed_and_duplicate_records(
    spark, tmp_path
):
    null_key_record = make_delivery_record(
        {"race_id": "1", "driver_id": "2", "lap": None}
    )
    trailing_records = [
        lap(1, time="early"),
        lap(1),
        null_key_record,
        None,
        lap(999),
        *[lap("01")] * 2,
    ]
    batches = [
        delivery(1, [lap(number, time="old") for number in range(1, 1001)]),
        delivery(2, [make_delivery_record(b"{"), *trailing_records]),
        delivery(3, []),
        delivery(4, None),
    ]
    append_rows(tmp_path, "lap_deliveries", batches)
    store = LapStore(spark, str(tmp_path / "store"))
    replayed = []
    store.start(read_delivery_stream(spark, tmp_path)).awaitTermination()
    usage = measure_resource_usage(
        spark, lambda: replayed.extend(store.replay().collect())
    )

    changed = {
        (r.lap, r.time, r.record_index, r.outcome)
        for r in replayed
        if r.outcome != "kept"
    }
    assert len(replayed) == 1001
    assert changed == {
        ("1", None, 2, "replaced"),
        ("999", None, 5, "replaced"),
        ("01", None, 7, "added"),
    }
    assert_rows_equal(store.unstored.read().select("record_index"), [(0,), (3,), (4,)])
    # The lap table is scanned twice: once to look up the recovered laps and once for the result.
    assert usage.rows_read < 2_500


def test_raw_files_are_ingested_exactly_once(spark, tmp_path):
    for files in (
        {"lap_times/a.csv": "1"},
        {"lap_times.csv": "1", "lap_times/_b.csv": "2"},
        {},
    ):
        laps_df = stream_dataset(
            spark, write_files(tmp_path / "raw", files), LAP_TIMES, 1
        )
        ingested_df = runtime.append_available_to_table(laps_df, str(tmp_path / "job"))
    assert_rows_equal(
        ingested_df.select("source_key", "race_id"),
        [("lap_times/a.csv", 1), ("lap_times.csv", 1)],
    )
