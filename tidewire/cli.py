"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs.backfill import STEP_ROWS, backfill
from tidewire.jobs.emotions import load_trained, train, extract_training_examples
from tidewire.jobs.keyed_writes import upsert
from tidewire.jobs.lake_upkeep import ALLOWED_BAD_SHARE, extract_table, publish_passing
from tidewire.jobs.load_files import MESSAGE_FORMATS, load_files
from tidewire.jobs.replay import repair_and_replay
from tidewire.models.neural import NeuralModel
from tidewire.models.token_weights import TokenWeightModel
from tidewire.operators.decode import encode_json_records
from tidewire.operators.file_messages import LINE_FIELDS
from tidewire.plans import (
    changes,
    emotions,
    files,
    lake,
    sentiment,
    topics,
    trends,
    views,
)
from tidewire.plans.dataset import EMOTION_TOPIC, SENTIMENT_TOPIC
from tidewire.sources.files import FileFolder
from tidewire.sources.relational import (
    Database,
    ExportedDatabase,
    JdbcDatabase,
    hex_key_ranges,
)
from tidewire.sources.schemas import from_json_types
from tidewire.sources.topics import TOPIC_KINDS, Topic, open_topic
from tidewire.streaming.drift import start_drift_monitor
from tidewire.streaming.enrich import start_emotions, start_sentiment
from tidewire.streaming.ingest import SCHEMA_FORMATS, start_archive, start_lake_ingest
from tidewire.streaming.progress import ProgressLog
from tidewire.streaming.relations import create_source
from tidewire.streaming.replica import Replica
from tidewire.streaming.runtime import StreamSettings
from tidewire.streaming.views import messages_per_second, open_view
from tidewire.tables.formats import FORMATS
from tidewire.tables.named import open_table, register_lake

Arguments = argparse.Namespace

_LAKE_TABLE_HELP = "a folder, or iceberg:catalog.namespace.table"

_MODEL_LOADERS = {
    "weights": lambda spark, path: TokenWeightModel(spark.read.parquet(path)),
    "trained": load_trained,
    "neural": NeuralModel,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that ``argv`` names. The master and other settings come from ``spark-submit``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    arguments.command(SparkSession.builder.appName("tidewire").getOrCreate(), arguments)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made plan by name."""
    return {
        name: function
        for module in (topics, files, sentiment, emotions, views, lake, changes, trends)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made plan over a folder of tables."""
    _write_or_show(all_plans()[arguments.name](spark, arguments.data), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Register a topic as a typed relation and run SQL on it."""
    create_source(
        spark,
        arguments.topic,
        arguments.schema,
        arguments.kind,
        _resolve_topic_location(arguments, arguments.topic),
    )
    _write_or_show(spark.sql(arguments.sql), arguments)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load a file or a folder of files into a topic."""
    topic = _topic(spark, arguments)
    folder = FileFolder(spark, arguments.files)
    report = load_files(topic, folder, arguments.format, fields=arguments.fields)
    rejected = report.rejected.count()
    print(
        json.dumps(
            {
                "messages": report.messages,
                "file_bytes": report.file_bytes,
                "rejected": rejected,
            }
        )
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Decode a topic into the staging branch of a lake table. A wider schema adds columns to the table."""
    topic = _topic(spark, arguments)
    settings = _build_stream_settings(arguments)
    table = arguments.schema, arguments.format, arguments.table
    progress = ProgressLog(spark, arguments.progress) if arguments.progress else None
    start_lake_ingest(topic, *table, settings, arguments.coordinates, progress).run(
        arguments.seconds
    )


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Audit a lake table's waiting commits, publish up to the first that fails, and print their rows by outcome."""
    findings = publish_passing(
        open_table(spark, arguments.table),
        arguments.allowed_share,
        arguments.audit_only,
    )
    print(json.dumps(dict(findings.groupBy("outcome").sum("row_count").collect())))


def _refs(spark: SparkSession, arguments: Arguments) -> None:
    """List a lake table's branches and snapshots, one line of JSON each."""
    register_lake(spark, arguments.table, "lake")
    for rows in (
        spark.table("lake_refs").orderBy("ref_name"),
        spark.table("lake_snapshots").orderBy("committed_at"),
    ):
        for (line,) in encode_json_records(rows).toLocalIterator():
            print(line)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run SQL on a lake table or a live view by name, without writing to it."""
    if arguments.table:
        register_lake(spark, arguments.table, arguments.name)
    else:
        open_view(spark, arguments.view, arguments.name)
    _write_or_show(spark.sql(arguments.sql), arguments)


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Repair a topic's invalid messages, publish those whose event is missing, and print the records by outcome."""
    outcomes = repair_and_replay(
        _topic(spark, arguments),
        _topic(spark, arguments, arguments.to),
        arguments.output,
    )
    print(json.dumps(dict(outcomes.groupBy("outcome").count().collect())))


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Append a topic's records to a folder of files: raw, or decoded if a schema is given."""
    schema = None if arguments.schema is None else from_json_types(arguments.schema)
    job = start_archive(
        _topic(spark, arguments),
        arguments.output,
        arguments.format,
        _build_stream_settings(arguments),
        schema,
    )
    job.run(arguments.seconds)


def _sentiment(spark: SparkSession, arguments: Arguments) -> None:
    """Publish a keyword sentiment for every record of a topic."""
    source = _topic(spark, arguments)
    target = _topic(spark, arguments, arguments.to)
    start_sentiment(source, target, _build_stream_settings(arguments)).run(
        arguments.seconds
    )


def _emotions(spark: SparkSession, arguments: Arguments) -> None:
    """Publish an emotion for every valid message of a topic."""
    source = _topic(spark, arguments)
    target = _topic(spark, arguments, arguments.to)
    model = _MODEL_LOADERS[arguments.model_kind](spark, arguments.model)
    start_emotions(source, target, model, _build_stream_settings(arguments)).run(
        arguments.seconds
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Learn an emotion classifier from a topic of labelled messages."""
    train(extract_training_examples(_topic(spark, arguments).read()), arguments.model)


def _drift(spark: SparkSession, arguments: Arguments) -> None:
    """Keep an hourly report of how far a topic's messages have moved from what a table of token weights knows."""
    history = spark.read.parquet(arguments.history)
    weights = spark.read.parquet(arguments.model)
    job = start_drift_monitor(
        _topic(spark, arguments),
        history,
        weights,
        arguments.output,
        _build_stream_settings(arguments),
    )
    job.run(arguments.seconds).read().orderBy("hour_start", ascending=False).show(
        truncate=False
    )


def _view(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a stored view of a topic's messages and characters per second."""
    job = messages_per_second(
        _topic(spark, arguments),
        arguments.name,
        arguments.output,
        _build_stream_settings(arguments),
    )
    job.run(arguments.seconds).read().show(truncate=False)


def _upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a log of writes to a keyed table, publishing the changes if a topic is given."""
    change_topic = _topic(spark, arguments) if arguments.topic else None
    upsert(
        arguments.table,
        spark.read.parquet(arguments.writes),
        arguments.key,
        change_topic=change_topic,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Send a relational table's existing rows to its change topic."""
    table = _open_database(spark, arguments).table(arguments.table)
    sent = backfill(
        table, _topic(spark, arguments), arguments.cursor, arguments.step_rows
    )
    print(json.dumps({"rows": sent}))


def _replicate(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a replica of a relational table current from its change topic."""
    snapshot = _open_database(spark, arguments).table(arguments.table)
    job = Replica(spark, arguments.output).start(
        snapshot, _topic(spark, arguments), _build_stream_settings(arguments)
    )
    job.run(arguments.seconds)


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a relational table to the lake."""
    print(
        json.dumps(
            {
                "rows": extract_table(
                    _open_database(spark, arguments), arguments.table, arguments.output
                ).count()
            }
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidewire", description="Streaming and batch jobs for text messages."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *option_groups: Callable, **required: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for add_options in option_groups:
            add_options(sub)
        for name, meaning in required.items():
            sub.add_argument(f"--{name}", required=True, help=meaning)
        return sub

    sub = add(_plan, _result_options, data="folder of <table>.parquet tables")
    sub.add_argument(
        "name", choices=all_plans(), metavar="name", help="one of the plans below"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n{_format_paragraph(plan.__doc__)}"
        for name, plan in all_plans().items()
    )
    sub = add(
        _query,
        _topic_options,
        _result_options,
        sql="a query that names the topic as a table",
    )
    sub.add_argument(
        "--schema",
        type=json.loads,
        required=True,
        help='such as {"message": "VARCHAR"}',
    )
    sub = add(_load, _topic_options, files="a file or a folder")
    sub.add_argument("--format", choices=MESSAGE_FORMATS, default="text")
    sub.add_argument(
        "--fields",
        type=json.loads,
        default=LINE_FIELDS,
        help="the field list of Avro records",
    )
    add(
        _repair,
        _topic_options,
        to="the topic for repaired messages",
        output="the folder for outcomes and quarantine",
    )

    sub = add(_ingest, _topic_options, _stream_options, table=_LAKE_TABLE_HELP)
    sub.add_argument(
        "--schema",
        type=json.loads,
        required=True,
        help="names with their types, or a field list",
    )
    sub.add_argument(
        "--format",
        choices=SCHEMA_FORMATS,
        default="json",
        help="ddl for Spark's types, avro for a list",
    )
    sub.add_argument(
        "--coordinates",
        action="store_true",
        help="keep each record's partition and offset",
    )
    sub.add_argument(
        "--progress", help="a folder for a table with a row about each batch"
    )
    sub = add(_publish, table=_LAKE_TABLE_HELP)
    sub.add_argument(
        "--allowed-share",
        type=float,
        default=ALLOWED_BAD_SHARE,
        help="of bad rows in a commit",
    )
    sub.add_argument(
        "--audit-only",
        action="store_true",
        help="tell what would be published and move nothing",
    )
    add(_refs, table=_LAKE_TABLE_HELP)
    sub = add(
        _sql,
        _result_options,
        name="what the query calls the table or view",
        sql="the query",
    )
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help=_LAKE_TABLE_HELP)
    source.add_argument("--view", help="a live view's folder")
    sub = add(_archive, _topic_options, _stream_options, output="the archive's folder")
    sub.add_argument("--format", choices=FORMATS, default="json")
    sub.add_argument("--schema", type=json.loads, help='such as {"message": "string"}')

    sub = add(_sentiment, _topic_options, _stream_options)
    sub.add_argument("--to", default=SENTIMENT_TOPIC, help="the topic for the results")
    sub = add(_emotions, _topic_options, _stream_options, model="the model's path")
    sub.add_argument("--model-kind", choices=_MODEL_LOADERS, default="weights")
    sub.add_argument("--to", default=EMOTION_TOPIC, help="the topic for the results")
    add(_train, _topic_options, model="the folder to store the model in")
    paths = {
        "model": "the token weights",
        "history": "earlier messages, as Parquet",
        "output": "the report's folder",
    }
    add(_drift, _topic_options, _stream_options, **paths)
    sub = add(_view, _topic_options, _stream_options, output="the view's folder")
    sub.add_argument(
        "--name", default="messages_per_second", help="the view's name in SQL"
    )

    sub = add(
        _upsert,
        table="the keyed table's folder",
        writes="the log of writes, as Parquet",
    )
    sub.add_argument(
        "--key", nargs="+", default=["event_id"], help="one or more key columns"
    )
    _topic_options(sub, required=False)
    sub = add(
        _backfill,
        _topic_options,
        _database_options,
        cursor="the folder that keeps the cursor",
    )
    sub.add_argument(
        "--step-rows",
        type=int,
        default=STEP_ROWS,
        help="rows between saves (default: %(default)s)",
    )
    add(
        _replicate,
        _topic_options,
        _stream_options,
        _database_options,
        output="the replica's folder",
    )
    add(_extract, _database_options, output="the copy's folder")
    return parser


def _format_paragraph(text: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 96), "    ")


def _topic_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--topic", required=required)
    parser.add_argument(
        "--kind", choices=TOPIC_KINDS, default="kafka", help="what holds the topics"
    )
    parser.add_argument(
        "--location",
        required=required,
        help="bootstrap servers, or the parent of the topics' folders",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for this job's position"
    )
    parser.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    parser.add_argument("--group", help="the prefix of the Kafka consumer group")
    parser.add_argument(
        "--interval",
        type=float,
        default=30,
        help="seconds between batches (default: %(default)s)",
    )
    parser.add_argument("--seconds", type=float, help="stop after this long")
    parser.add_argument(
        "--catch-up", action="store_true", help="read what is there and end"
    )


def _database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        required=True,
        help="a JDBC URL, or a folder of <table>.parquet exports",
    )
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--key",
        default="event_id",
        help="the hex key column by which a JDBC read is divided",
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=16,
        help="parallel JDBC reads (default: %(default)s)",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder and don't show it"
    )


def _resolve_topic_location(arguments: Arguments, topic: str) -> str:
    if not arguments.location:
        raise ValueError("--topic needs --location")
    return (
        f"{arguments.location}/{topic}"
        if arguments.kind == "folder"
        else arguments.location
    )


def _topic(spark: SparkSession, arguments: Arguments, name: str | None = None) -> Topic:
    name = name or arguments.topic
    return open_topic(
        spark, arguments.kind, name, _resolve_topic_location(arguments, name)
    )


def _build_stream_settings(arguments: Arguments) -> StreamSettings:
    interval = None if arguments.catch_up else arguments.interval
    return StreamSettings(
        arguments.checkpoint, interval, arguments.start, arguments.group
    )


def _open_database(spark: SparkSession, arguments: Arguments) -> Database:
    if arguments.database.startswith("jdbc:"):
        return JdbcDatabase(
            spark, arguments.database, hex_key_ranges(arguments.key, arguments.readers)
        )
    return ExportedDatabase(spark, arguments.database)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=80)
