"""End-to-end tests that chain CLI commands in typical workflows."""

from __future__ import annotations

import json
from dataclasses import asdict

import pytest

from pitwall.cli import main
from pitwall.plans.deliveries import DeliveredTable
from pitwall.plans.incremental_fact import IncrementalFact
from pitwall.plans.queries import WEATHER_SPEC_FILE
from pitwall.registry import all_queries
from pitwall.sources import jdbc
from pitwall.sources.lake import Lake
from pitwall.sources.scratch_database import embedded_database
from pitwall.specs import LAP_TIMES
from pitwall.streaming.broker import TopicConsumer
from pitwall.streaming.consumer import LapStore
from tests.one_race import SINGLE_RACE_FILES, EXPECTED_FACT_ROW
from tests.support import (
    append_rows,
    assert_rows_equal,
    delivery,
    make_delivery_record,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in the command with ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_source_files_load_into_warehouse_via_database(spark, tmp_path, run):
    databases = {
        n: embedded_database(str(tmp_path / n), n) for n in ("racing", "marts")
    }
    write_files(
        tmp_path,
        {f"{name}.json": json.dumps(asdict(d)) for name, d in databases.items()},
    )
    write_files(tmp_path / "source", SINGLE_RACE_FILES)
    write_files(tmp_path, {"seasons.sql": 'SELECT "year" FROM {schema}.races'})

    run("land @/source @")
    run(f"clean @/raw @/processed --database @/racing.json --spec {WEATHER_SPEC_FILE}")
    run("warehouse --source @/racing.json --warehouse @/marts.json")
    run("warehouse @/seasons.sql:year --source @/racing.json --warehouse @/marts.json")
    assert_rows_equal(jdbc.read_table(spark, databases["marts"], "seasons"), [(2025,)])
    run("extract @/extracts @/seasons.sql --database @/racing.json --split-by year")
    assert_rows_equal(
        jdbc.read_table(spark, databases["marts"], "fact_races_results"),
        [EXPECTED_FACT_ROW],
    )
    assert_rows_equal(Lake(spark, str(tmp_path / "extracts"))["seasons"], [(2025,)])


def test_batch_loads_database_and_warehouse(spark, tmp_path, run):
    databases = {
        n: embedded_database(str(tmp_path / n), n) for n in ("racing", "marts")
    }
    write_files(
        tmp_path,
        {f"{name}.json": json.dumps(asdict(d)) for name, d in databases.items()},
    )
    write_files(tmp_path / "source", SINGLE_RACE_FILES | {"weather.csv": "header\n1"})
    run(
        "batch @/source @/raw @/processed --database @/racing.json --warehouse @/marts.json "
        f"--spec {WEATHER_SPEC_FILE}"
    )
    assert jdbc.count_rows(spark, databases["racing"], "weather") == 1
    assert_rows_equal(
        jdbc.read_table(spark, databases["marts"], "fact_races_results"),
        [EXPECTED_FACT_ROW],
    )


def test_reports_run_on_batch_output(spark, tmp_path, run):
    write_files(tmp_path / "source", SINGLE_RACE_FILES)
    write_files(tmp_path, {"teams.sql": "SELECT name FROM constructors"})

    run("batch @/source @/raw @/processed --warehouse-folder @/out")
    run("audit @/raw @/out")
    run("derive @/processed @/out @/teams.sql")
    run("query constructor_reliability @/processed --output @/out")
    output_lake = Lake(spark, str(tmp_path / "out"))
    assert_rows_equal(output_lake["fact_races_results"], [EXPECTED_FACT_ROW])
    assert output_lake["broken_records"].count() == 2
    assert_rows_equal(output_lake["teams"], [("Arrow",)])
    assert_rows_equal(
        output_lake["constructor_reliability"], [(2025, "Arrow", 1, 0, 0.0, 1)]
    )


def test_published_lap_file_is_upserted_into_store(spark, tmp_path, run):
    write_files(
        tmp_path, {"in/a.csv": "1,2,3,4,first,5\n1,2,3,4,second,\n1,2,4,4,beyond,6\n"}
    )
    run("publish-files @/in @/streams laps --cap 2")
    run("consume @/streams laps @/store")
    stored_df = LapStore(spark, str(tmp_path / "store")).read()
    assert_rows_equal(stored_df, [("1", "2", "3", "4", "second", None)])


def test_lap_feed_loads_into_store_via_topic(spark, tmp_path, run):
    append_rows(tmp_path, "lap_feed", [{"line_no": 7, "line": "1,2,3"}])
    run("publish-topic @/lap_feed @/broker laps @/producer")
    run("consume-topic @/broker laps @/store")
    stored_df = TopicConsumer(spark, str(tmp_path / "store")).read()
    assert_rows_equal(stored_df, [("1", "2", "3", None, None, None, 7)])


def test_failed_deliveries_are_replayed(spark, tmp_path, run):
    records = [
        make_delivery_record(b"made-up junk"),
        make_delivery_record({"race_id": "1", "driver_id": "2", "lap": "3"}),
    ]
    append_rows(tmp_path, "lap_deliveries", [delivery(1, records)])
    run("follow @/lap_deliveries @/store latest-laps")
    run("replay @/store")
    assert LapStore(spark, str(tmp_path / "store")).read().count() == 1


def test_delivery_is_applied_to_stored_tables(spark, empty_dir, tmp_path, run):
    write_files(
        tmp_path / "delivery",
        SINGLE_RACE_FILES | {"lap_times.csv": "1,2,3\n1,2,3\n1,2,4"},
    )
    run(f"apply {empty_dir} @/delivery @/laps lap_times --replace race_id")
    run(f"refresh {empty_dir} @/delivery @/fact")
    run("watch @/delivery @/watched lap_times")
    laps_df = DeliveredTable(
        spark, f"{tmp_path}/laps", LAP_TIMES, ["race_id"]
    ).table.read()
    assert_rows_equal(laps_df.select("lap"), [(3,), (4,)])
    assert_rows_equal(
        IncrementalFact(spark, f"{tmp_path}/fact").read(), [EXPECTED_FACT_ROW]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/watched/table").select("lap"),
        [(3,), (3,), (4,)],
    )


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
