"""End-to-end CLI tests, from loading settings to writing tables."""

import re
from pathlib import Path

import pytest

from tests.awkward import write_rows
from tests.comparing import run_sql
from tierlake.catalog import get_jobs_by_name
from tierlake.cli import main
from tierlake.layers import sql
from tierlake.settings import Settings
from tierlake.sources.broker import KafkaTopic

DIRECTORY_ENV_VARS = {
    "TIERLAKE_DATA_DIR": "/data",
    "TIERLAKE_CHECKPOINT_DIR": "/checkpoints",
}


@pytest.fixture
def run(lake, monkeypatch):
    """Return a CLI runner that targets the test lake through environment variables."""
    monkeypatch.setenv("TIERLAKE_DATA_DIR", lake.data_dir)
    monkeypatch.setenv("TIERLAKE_CHECKPOINT_DIR", lake.checkpoint_dir)
    monkeypatch.setenv("TIERLAKE_SPARK_LOG_LEVEL", "OFF")
    return lambda command: main(command.split())


def count(lake, layer: str, table_name: str = "taxi_trips") -> int:
    return lake.table(layer, table_name).read().count()


def test_defaults_to_kafka_earliest_offsets_and_ten_second_trigger(spark):
    settings = Settings.load(DIRECTORY_ENV_VARS)
    options = settings.run_options()
    assert (options.trigger, options.output_mode) == ("10 seconds", "append")
    assert options.progress_seconds is None
    assert settings.broker(spark) == KafkaTopic(
        spark, "localhost:9092", "taxi_trips", "earliest"
    )


def test_options_override_env_vars_and_directories_are_required():
    environment = DIRECTORY_ENV_VARS | {
        "TIERLAKE_TOPIC": "a",
        "TIERLAKE_PROGRESS_SECONDS": "5",
    }
    settings = Settings.load(environment, topic="b")
    assert (settings.topic, settings.progress_seconds) == ("b", 5)
    with pytest.raises(ValueError, match="TIERLAKE_DATA_DIR"):
        Settings.load({})


def test_every_registered_job_is_documented():
    assert all(job.__doc__ for job in get_jobs_by_name().values())
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \| [A-Z]", jobs_doc, re.MULTILINE)) == set(
        get_jobs_by_name()
    )


def test_pipeline_from_publish_to_gold_and_table_maintenance(
    run, lake, awkward_dir, tmp_path, capsys
):
    source_option = f"--source-path {tmp_path}/log"
    events = run_sql(awkward_dir, sql.INGESTED_EVENTS)
    valid_events = run_sql(
        awkward_dir, f"SELECT trip_id FROM ({sql.INGESTED_EVENTS}) WHERE {sql.IS_VALID}"
    )
    trip_count = len(set(valid_events["trip_id"].to_pylist()))

    for _ in range(2):
        assert run(f"publish {awkward_dir}/trip_events.parquet {source_option}") == 0
        assert run(f"bronze --drain --dead-letters {source_option}") == 0
    assert run("silver --drain --quarantine --no-thinning") == run("refresh") == 0
    assert (count(lake, "bronze"), count(lake, "dead_letter")) == (
        2 * events.num_rows,
        0,
    )
    assert count(lake, "quarantine") == 2 * (events.num_rows - valid_events.num_rows)
    assert count(lake, "silver") == trip_count
    assert (
        lake.table("gold", "taxi_trips").read().groupBy().sum("trips").first()[0]
        == trip_count
    )

    assert run("compact bronze") == run("expire bronze 2999-01-01") == 0
    assert count(lake, "bronze") == 0
    assert (
        run("restore bronze 3")
        == run("history bronze")
        == run("obsolete bronze 3")
        == 0
    )
    assert count(lake, "bronze") == 2 * events.num_rows
    stdout = capsys.readouterr().out
    assert "|restore" in stdout and "/v0000000001/rows/" in stdout


def test_upserts_bronze_stream_into_silver_and_erases_by_id(
    run, lake, awkward_dir, tmp_path
):
    assert run(f"bronze --drain --source-path {awkward_dir}/trip_messages.parquet") == 0
    assert run("upsert --drain") == 0
    valid_ids = run_sql(awkward_dir, sql.VALID_MESSAGES)["trip_id"].to_pylist()
    assert count(lake, "silver") == len(set(valid_ids))

    write_rows(tmp_path / "ids.parquet", "trip_history", [{"trip_id": valid_ids[0]}])
    assert run(f"erase silver {tmp_path}/ids.parquet") == run("compact silver") == 0
    assert count(lake, "silver") == len(set(valid_ids)) - 1


@pytest.mark.parametrize("command", ["layers --drain", "rebuild"])
def test_selects_dataset_by_name(run, lake, awkward_dir, command):
    assert (
        run(f"{command} --dataset events --source-path {awkward_dir}/events.parquet")
        == 0
    )
    funnel = run_sql(awkward_dir, sql.EVENT_FUNNEL)
    for layer in ("bronze", "silver"):
        assert count(lake, layer, "events") == sum(funnel[f"{layer}_rows"].to_pylist())


def test_expected_failures_print_error_and_exit_nonzero(run, tmp_path, capsys):
    write_rows(tmp_path / "log/0.parquet", "trip_messages", [])
    assert run("silver --drain") == 1
    assert (
        run(f"bronze --drain --table-format nonsense --source-path {tmp_path}/log") == 1
    )
    assert run("history gold") == run("restore gold 7") == 1
    stderr = capsys.readouterr().err
    assert "There is no table" in stderr and "Can't write format 'nonsense'" in stderr
