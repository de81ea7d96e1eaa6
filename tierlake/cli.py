"""The command line: one command per stream, batch rebuild or piece of table upkeep."""

import inspect
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, datetime

from tierlake.catalog import get_jobs_by_name
from tierlake.layers.bronze import bronze_job
from tierlake.layers.gold import gold_job, refresh_gold
from tierlake.layers.medallion import rebuild_layers, stream_layers
from tierlake.layers.publishing import to_messages
from tierlake.layers.silver import SilverOptions, silver_job
from tierlake.logs import configure_logging
from tierlake.maintenance.upserts import build_upsert_job
from tierlake.marts.live import busy_spell_job, daily_totals_job, sliding_demand_job
from tierlake.monitoring.silences import silence_job
from tierlake.plans.dataset import Dataset
from tierlake.plans.registry import get_dataset
from tierlake.plans.trips import TRIPS
from tierlake.quality.rejects import dead_letter_job, quarantine_job
from tierlake.session import build_session
from tierlake.settings import Settings
from tierlake.sources.feeds import FileFeed
from tierlake.streaming.job import (
    CheckpointMismatch,
    RunOptions,
    StreamJob,
    UnsafeOptions,
    run_concurrently,
)
from tierlake.streaming.supervisor import StreamCrashed, StreamInterrupted
from tierlake.tables.delta import DeltaTable
from tierlake.tables.following import SourceChanged
from tierlake.tables.history import UnknownVersion
from tierlake.tables.lake import FormatUnavailable, Lake
from tierlake.tables.upkeep import (
    TARGET_FILE_BYTES,
    compact,
    delete_before,
    delete_keys,
    describe_history,
    obsolete_files,
)
from tierlake.tables.versioned import CommitConflict, VersionedTable

# Errors whose message tells an operator all there is to know.
_EXPECTED_ERRORS = (
    CheckpointMismatch,
    CommitConflict,
    FileNotFoundError,
    FormatUnavailable,
    SourceChanged,
    StreamCrashed,
    StreamInterrupted,
    UnknownVersion,
    UnsafeOptions,
)

# The streams that keep live tables, by table name, each with the layer that it reads.
_DOWNSTREAM_JOBS = {
    "sliding_demand": ("silver", sliding_demand_job),
    "busy_spells": ("silver", busy_spell_job),
    "vendor_daily_totals": ("silver", daily_totals_job),
    "vendor_silences": ("bronze", silence_job),
}


@dataclass(frozen=True)
class Call:
    """One invocation of a command."""

    options: Namespace
    settings: Settings
    dataset: Dataset
    lake: Lake

    def run_options(self) -> RunOptions:
        options = self.options
        return self.settings.run_options(
            options.drain, options.recover, options.skip_changes
        )

    def stream(self, *jobs: StreamJob) -> None:
        run_concurrently(jobs, self.run_options())

    def silver_options(self) -> SilverOptions:
        options = self.options
        return SilverOptions(
            options.forget_keys, options.future_guard, thin_first=options.thinning
        )

    def table(self) -> VersionedTable | DeltaTable:
        layer = self.options.layer
        name = self.options.table or self.dataset.name
        if self.lake.table_format != "delta":
            return self.lake.versioned(layer, name)
        # Delta doesn't record which column its day partitions were made from.
        days = {"bronze": "ingest_ts", "silver": self.dataset.event_time}
        return self.lake.table(
            layer, name, days.get(layer) if name == self.dataset.name else None
        )


def _bronze(call: Call) -> None:
    """Stream the source into the bronze table."""
    source = call.settings.source(call.lake.spark, call.dataset)
    jobs = [bronze_job(call.lake, call.dataset, source)]
    if call.options.dead_letters:
        jobs.append(dead_letter_job(call.lake, call.dataset, source))
    call.stream(*jobs)


def _silver(call: Call) -> None:
    """Stream the bronze table into the append-only silver table."""
    options = call.silver_options()
    jobs = [silver_job(call.lake, call.dataset, options=options)]
    if call.options.quarantine:
        jobs.append(quarantine_job(call.lake, options.applied_to(call.dataset)))
    call.stream(*jobs)


def _upsert(call: Call) -> None:
    """Stream bronze trips into silver by merging, so that the latest report wins."""
    call.stream(build_upsert_job(call.lake, by_pickup_day=not call.options.search_all))


def _gold(call: Call) -> None:
    """Stream the closed hours of the silver table into the gold table."""
    call.stream(gold_job(call.lake, call.dataset))


def _layers(call: Call) -> None:
    """Run the bronze, silver and gold streams in one application."""
    source = call.settings.source(call.lake.spark, call.dataset)
    stream_layers(
        call.lake, call.dataset, source, call.run_options(), call.silver_options()
    )


def _follow(call: Call) -> None:
    """Keep live tables current from the lake's trips, each as a stream of its own."""
    chosen = (_DOWNSTREAM_JOBS[name] for name in call.options.names)
    call.stream(
        *(job(call.lake, call.lake.table(layer, TRIPS.name)) for layer, job in chosen)
    )


def _refresh(call: Call) -> None:
    """Recompute the gold hours that silver's changes affect, in batch."""
    refresh_gold(call.lake, call.dataset)


def _rebuild(call: Call) -> None:
    """Replace bronze, silver and gold from the whole source, in batch."""
    rebuild_layers(
        call.lake, call.dataset, call.settings.source(call.lake.spark, call.dataset)
    )


def _publish(call: Call) -> None:
    """Publish a table of events as keyed JSON messages."""
    spark = call.lake.spark
    events = FileFeed(
        spark, call.options.events, call.dataset.payload, call.options.format
    ).read()
    call.settings.broker(spark).publish(to_messages(events, call.dataset))


def _compact(call: Call) -> None:
    """Rewrite a table's small files into large ones."""
    if isinstance(table := call.table(), DeltaTable):
        return table.compact()
    columns = table.current().columns
    by_time = (*call.dataset.arrival, call.dataset.event_time, call.dataset.key)
    row_order = [name for name in by_time if name in columns] or columns
    compact(table, row_order, call.options.target_bytes)


def _expire(call: Call) -> None:
    """Delete a table's rows from before a cutoff."""
    if isinstance(table := call.table(), DeltaTable):
        return table.delete_before(call.options.cutoff)
    delete_before(table, call.options.cutoff)


def _erase(call: Call) -> None:
    """Delete a table's rows whose id is listed in a Parquet file."""
    ids = call.lake.spark.read.parquet(call.options.ids)
    if isinstance(table := call.table(), DeltaTable):
        return table.delete_keys(ids, call.dataset.key)
    delete_keys(table, ids, call.dataset.key)


def _history(call: Call) -> None:
    """List a table's commits."""
    table = call.table()
    commits = (
        table.describe_history()
        if isinstance(table, DeltaTable)
        else describe_history(table)
    )
    commits.show(commits.count(), truncate=False)


def _restore(call: Call) -> None:
    """Bring back an earlier version of a table as its newest."""
    call.table().restore(call.options.version)


def _obsolete(call: Call) -> None:
    """List the files that only versions before a given one need; Delta goes by age instead."""
    if isinstance(table := call.table(), DeltaTable):
        paths = (row[0] for row in table.obsolete_files().toLocalIterator())
    else:
        paths = obsolete_files(table, call.options.version)
    for path in paths:
        print(path)


def _job(call: Call) -> None:
    """Run a named job and store its result as the table reports/<name>."""
    job = get_jobs_by_name()[call.options.name]
    offered = {
        Lake | None: call.lake if call.options.in_lake else None,
        datetime: call.options.at,
    }
    arguments = {
        name: offered[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if offered.get(parameter.annotation) is not None
    }
    report = call.lake.table("reports", call.options.name)
    source_dir = call.options.source_dir or call.lake.data_dir
    report.overwrite(job(call.lake.spark, source_dir, **arguments))
    report.read().show()


def _utc_instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    settings = ArgumentParser(add_help=False)
    group = settings.add_argument_group(
        "settings", "also read from TIERLAKE_<NAME> variables"
    )
    for setting in fields(Settings):
        option = f"--{setting.name.replace('_', '-')}"
        group.add_argument(
            option, type=setting.metadata["parse"], help=setting.metadata["help"]
        )

    streams = ArgumentParser(add_help=False)
    streams.add_argument(
        "--drain", action="store_true", help="end once the input is used up"
    )
    streams.add_argument(
        "--skip-changes", action="store_true", help="follow only appends"
    )

    recovery = ArgumentParser(add_help=False)
    recovery.add_argument(
        "--recover", action="store_true", help="catch up from a new checkpoint"
    )

    cleaning = ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--future-guard", help="reject events this far ahead: '10 minutes'"
    )
    cleaning.add_argument(
        "--forget-keys", action="store_true", help="forget ids once they are old"
    )
    thinning = "drop repeats in each task first, in Python, to spread a hot id"
    cleaning.add_argument(
        "--thinning", action=BooleanOptionalAction, default=True, help=thinning
    )

    tables = ArgumentParser(add_help=False)
    tables.add_argument("layer", help="the table's layer, such as bronze")
    tables.add_argument("--table", help="the table's name, by default the dataset's")

    parser = ArgumentParser(prog="tierlake", description=__doc__)
    parser.set_defaults(recover=False)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable[[Call], None], *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        command = commands.add_parser(
            name, help=run.__doc__, parents=[*parents, settings]
        )
        command.set_defaults(run=run)
        return command

    bronze = add(_bronze, streams, recovery)
    bronze.add_argument(
        "--dead-letters", action="store_true", help="keep undecodable messages"
    )
    silver = add(_silver, streams, recovery, cleaning)
    silver.add_argument("--quarantine", action="store_true", help="keep rejected rows")
    upsert = add(_upsert, streams)
    upsert.add_argument(
        "--search-all", action="store_true", help="match beyond the pickup's day"
    )
    add(_gold, streams, recovery)
    add(_layers, streams, cleaning)
    follow = add(_follow, streams)
    follow.add_argument(
        "names", nargs="+", choices=_DOWNSTREAM_JOBS, metavar="name", help="%(choices)s"
    )
    add(_refresh)
    add(_rebuild)
    publish = add(_publish)
    publish.add_argument("events", help="a file or folder of events")
    publish.add_argument("--format", default="parquet", help="its file format")
    add(_compact, tables).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add(_expire, tables).add_argument(
        "cutoff", type=_utc_instant, help="ISO 8601, by default UTC"
    )
    add(_erase, tables).add_argument(
        "ids", help="a file or folder with the dataset's id column"
    )
    add(_history, tables)
    add(_restore, tables).add_argument("version", type=int)
    add(_obsolete, tables).add_argument("version", type=int)
    job = add(_job)
    job.add_argument(
        "name", choices=sorted(get_jobs_by_name()), metavar="name", help="%(choices)s"
    )
    job.add_argument(
        "source_dir", nargs="?", help="a folder of source tables, by default the lake"
    )
    job.add_argument(
        "--at", type=_utc_instant, help="the job's snapshot, cutoff, pause or split"
    )
    job.add_argument(
        "--in-lake", action="store_true", help="write its tables to the lake itself"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        settings = Settings.load(**vars(options))
        dataset = get_dataset(settings.dataset)
    except ValueError as error:
        parser.error(str(error))
    configure_logging(settings.log_level)
    app_name = f"tierlake_{options.command}"
    spark = build_session(app_name, settings.spark_log_level, settings.session_conf())
    try:
        options.run(Call(options, settings, dataset, settings.lake(spark)))
    except _EXPECTED_ERRORS as error:
        print(f"tierlake: {error}", file=sys.stderr)
        return 1
    return 0
