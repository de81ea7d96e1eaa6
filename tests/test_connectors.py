"""Verify the calls made to the Kafka and Delta connectors, using stubs in place of the real ones."""

import json
import logging
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tests.awkward import (
    create_source_df,
    march_timestamp,
    make_message_row,
    make_bronze_row,
    write_rows,
)
from tierlake.cli import main
from tierlake.layers.bronze import bronze_job
from tierlake.maintenance.upserts import upsert_trips
from tierlake.plans.schemas import MESSAGE_LOG, STORED_TRIP
from tierlake.plans.trips import TRIPS
from tierlake.settings import Settings
from tierlake.sources.broker import ENVELOPE, KafkaTopic
from tierlake.streaming.job import RunOptions, StreamJob
from tierlake.tables.delta import DELTA_CONF
from tierlake.tables.lake import FormatUnavailable, Lake
from tierlake.tables.versioned import IdempotencyToken


def spy_on(
    monkeypatch, target_class: type, method_name: str, stub=None
) -> list[SimpleNamespace]:
    """Record calls to a method, delegating to ``stub`` if given or to the original otherwise."""
    calls = []
    delegate = stub or getattr(target_class, method_name)

    def record_call(self, *args, **kwargs):
        calls.append(SimpleNamespace(args=args, options=kwargs))
        return delegate(self, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, record_call)
    return calls


@pytest.fixture
def topic(spark) -> KafkaTopic:
    return KafkaTopic(
        spark, "broker:9092", "trips", "latest", {"kafka.security.protocol": "SSL"}
    )


@pytest.fixture
def kafka_records(tmp_path):
    """Return a file-backed ``load`` stub that serves one synthetic message with the Kafka source columns."""
    write_rows(
        tmp_path / "log/0.parquet",
        "trip_messages",
        [make_message_row(7, '{"event_id": "e"}', 3)],
    )

    def load(reader, **options):
        messages_df = reader.schema(MESSAGE_LOG).parquet(str(tmp_path / "log"))
        kafka_df = messages_df.toDF(
            "topic", "partition", "offset", "timestamp", "key", "value"
        )
        return kafka_df.select(
            "key", "value", *kafka_df.columns[:4], lit(0).alias("timestampType")
        )

    return load


@pytest.mark.parametrize("trigger", ["1 second", None])
def test_bronze_streams_from_kafka_with_trigger_and_logs_config(
    lake, topic, kafka_records, monkeypatch, caplog, trigger
):
    caplog.set_level(logging.INFO, "tierlake")
    load_calls = spy_on(monkeypatch, DataStreamReader, "load", kafka_records)
    trigger_calls = spy_on(monkeypatch, DataStreamWriter, "trigger")
    job = bronze_job(lake, TRIPS, topic)
    with job.start(RunOptions(trigger, progress_seconds=30)) as running_job:
        running_job.catch_up()

    assert load_calls[0].options.items() >= {
        ("format", "kafka"),
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "trips"),
        ("startingOffsets", "latest"),
        ("kafka.security.protocol", "SSL"),
    }
    assert [call.options for call in trigger_calls] == [
        {"processingTime": trigger}
    ] * bool(trigger)
    bronze_df = job.table.read().select("kafka_partition", "kafka_offset", "event_id")
    assert bronze_df.collect() == [(3, 7, "e")]
    assert json.loads(caplog.messages[0]).items() >= {
        ("event", "bronze_starting"),
        ("brokers", "broker:9092"),
        ("topic", "trips"),
        ("trigger", trigger),
        ("progress_seconds", 30),
        ("table_path", job.table.path),
        ("checkpoint_path", job.checkpoint.path),
    }


def test_table_stream_logs_source_path(spark, lake, caplog):
    caplog.set_level(logging.INFO, "tierlake")
    source = lake.versioned("bronze", "numbers")
    source.append(spark.range(1))
    StreamJob(lake, "silver", "numbers", source).run()
    assert json.loads(caplog.messages[0])["source_path"] == source.path


def test_kafka_topic_batch_read_and_publish(spark, topic, kafka_records, monkeypatch):
    load_calls = spy_on(monkeypatch, DataFrameReader, "load", kafka_records)
    save_calls = spy_on(
        monkeypatch, DataFrameWriter, "save", lambda writer, **options: None
    )
    assert (
        tuple(topic.read().columns) == ENVELOPE
        and "startingOffsets" not in load_calls[0].options
    )
    topic.publish(spark.sql("select 'pu:1' as key, '{}' as value"))
    assert save_calls[0].options == {
        "format": "kafka",
        "topic": "trips",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "kafka.security.protocol": "SSL",
    }


def test_delta_session_conf_is_set_and_reported_when_write_check_fails(
    spark, lake, monkeypatch
):
    settings = Settings(
        lake.data_dir, lake.checkpoint_dir, "delta", spark_conf={"a": "b"}
    )
    assert settings.session_conf() == DELTA_CONF | {"a": "b"}
    assert Settings(lake.data_dir, lake.checkpoint_dir).session_conf() == {}
    spy_on(monkeypatch, DataFrameWriter, "save", lambda writer, path: 1 / 0)
    with pytest.raises(
        FormatUnavailable, match="DeltaSparkSessionExtension.*DeltaCatalog"
    ):
        settings.lake(spark).check_writable()


def test_delta_table_supports_daily_partitioning_merge_and_time_travel(
    spark, monkeypatch
):
    trips = create_source_df(
        spark,
        "trip_history",
        [make_bronze_row("a", march_timestamp(1), march_timestamp(1))],
    )
    table = Lake(spark, "/data", "/checkpoints", "delta").table(
        "silver", "t", TRIPS.event_time
    )
    load_calls = spy_on(
        monkeypatch, DataFrameReader, "load", lambda *_, **__: table.laid_out(trips)
    )
    save_calls = spy_on(monkeypatch, DataFrameWriter, "save", lambda writer, path: None)
    partition_by_calls = spy_on(monkeypatch, DataFrameWriter, "partitionBy")
    options_calls = spy_on(monkeypatch, DataFrameWriter, "options")
    sql_calls = spy_on(monkeypatch, SparkSession, "sql", lambda *_, **__: None)

    table.append(trips, IdempotencyToken("stream", 4))
    assert (save_calls[0].args, partition_by_calls[0].args) == (
        ("/data/silver/t",),
        ("file_day",),
    )
    assert options_calls[0].options == {"txnAppId": "stream", "txnVersion": 4}
    assert (
        table.read(3).columns
        == table.read(as_of=march_timestamp(2)).columns
        == STORED_TRIP.names
    )
    time_travel_options = [
        {"versionAsOf": 3},
        {"timestampAsOf": "2025-03-02T00:00:00+00:00"},
    ]
    assert [call.options for call in load_calls] == time_travel_options

    upsert_trips(
        table,
        create_source_df(
            spark,
            "bronze_trips",
            [make_bronze_row("a", march_timestamp(2), march_timestamp(2))],
        ),
    )
    assert sql_calls[0].args[0] == (
        "MERGE INTO delta.`/data/silver/t` stored USING {rows} offered "
        "ON stored.`trip_id` = offered.`trip_id` "
        "WHEN MATCHED AND offered.`event_ts_parsed` > stored.`event_ts_parsed` THEN UPDATE SET * "
        "WHEN NOT MATCHED THEN INSERT *"
    )
    assert sql_calls[0].options["rows"].columns == [*STORED_TRIP.names, "file_day"]


@pytest.mark.parametrize(
    "command, statement",
    [
        ("history silver", "DESCRIBE HISTORY {}"),
        ("restore silver 3", "RESTORE TABLE {} TO VERSION AS OF 3"),
        ("compact silver", "OPTIMIZE {}"),
        ("obsolete silver 0", "VACUUM {} DRY RUN"),
        (
            "expire silver 2025-03-02T12:00",
            "DELETE FROM {} WHERE file_day <= DATE '2025-03-02' "
            "AND `event_ts_parsed` < TIMESTAMP '2025-03-02T12:00:00+00:00'",
        ),
    ],
)
def test_maintenance_commands_issue_delta_sql(spark, monkeypatch, command, statement):
    monkeypatch.setattr("tierlake.cli.build_session", lambda *_: spark)
    sql_calls = spy_on(monkeypatch, SparkSession, "sql", lambda *_: spark.range(0))
    assert (
        main(
            f"{command} --table-format delta --data-dir /d --checkpoint-dir /c".split()
        )
        == 0
    )
    (call,) = sql_calls
    assert call.args == (statement.format("delta.`/d/silver/taxi_trips`"),)
