"""Run the producer, the consumer, a live view or a job from the command line.

Every option of ``produce``, ``consume`` and ``relay`` can also come from the environment, as
``POSTFLOW_`` and its name in capitals.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from postflow.catalog import jobs, discover_live_views
from postflow.plans.ingest.feed_files import import_lines
from postflow.session import open_session
from postflow.settings import (
    ConsumerSettings,
    ProducerSettings,
    StageSettings,
    parse_setting,
)
from postflow.sinks.console import PREVIEW_ROW_LIMIT
from postflow.sources.feed import stream_feed
from postflow.sources.topics import open_topics
from postflow.storage import Folder
from postflow.streaming.consumer import Consumer
from postflow.streaming.producer import Producer
from postflow.streaming.relay import relay
from postflow.streaming.views.base import FEED, TOPICS


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postflow").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except KeyboardInterrupt:
        raise SystemExit("postflow: stopped by a signal") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, *classes: type[StageSettings]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        for setting in {
            field.name: field for cls in classes for field in fields(cls)
        }.values():
            subparser.add_argument(
                "--" + setting.name.replace("_", "-"),
                type=partial(parse_setting, setting.type),
                default=argparse.SUPPRESS,
                help=setting.metadata["help"],
                **({"nargs": "?", "const": True} if setting.type is bool else {}),
            )
        return subparser

    add_command("produce", _run_producer, ProducerSettings)
    add_command("consume", _run_consumer, ConsumerSettings)
    add_command("relay", _run_relay, ProducerSettings, ConsumerSettings)
    add_command("list", _list_catalog)

    import_cmd = add_command("import", _run_import)
    import_cmd.add_argument(
        "--landing", required=True, help="folder of JSON-lines files"
    )
    import_cmd.add_argument(
        "--output", required=True, help="new folder for posts and quarantine"
    )

    view_cmd = add_command("view", _run_view)
    view_cmd.add_argument(
        "view",
        choices=discover_live_views(),
        metavar="VIEW",
        help="see 'postflow list'",
    )
    view_cmd.add_argument(
        "--folder", required=True, help="where its tables and checkpoint are kept"
    )
    view_cmd.add_argument(
        "--broker", help="where the topics are: kafka://host:port or a folder"
    )
    view_cmd.add_argument("--topic", help="read only this topic")
    view_cmd.add_argument("--feed", help="folder in which the feed lands")
    view_cmd.add_argument(
        "--follow", action="store_true", help="keep running once caught up"
    )

    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job", choices=jobs(), metavar="JOB", help="see 'postflow list'"
    )
    run_cmd.add_argument("--data", required=True, help="folder of the stored tables")
    run_cmd.add_argument(
        "--output", help="new folder for the result; without it, rows are printed"
    )
    _add_key_value_option(run_cmd, "--set", "a parameter of the job")
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=parse_pair,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _load_settings[Kind: StageSettings](
    cls: type[Kind], arguments: argparse.Namespace
) -> Kind:
    field_names = {field.name for field in fields(cls)}
    try:
        return cls.from_env(
            **{k: v for k, v in vars(arguments).items() if k in field_names}
        )
    except ValueError as error:
        raise SystemExit(f"postflow: {error}") from error


def _create_session(arguments: argparse.Namespace, label: str, *addresses: str):
    return open_session(f"postflow {label}", *addresses, settings=dict(arguments.conf))


def _run_producer(arguments: argparse.Namespace) -> None:
    """Publish the feed to a topic."""
    settings = _load_settings(ProducerSettings, arguments)
    with _create_session(arguments, "producer", settings.broker) as spark:
        Producer(spark, settings).run()


def _run_consumer(arguments: argparse.Namespace) -> None:
    """Store a topic's posts in a collection."""
    settings = _load_settings(ConsumerSettings, arguments)
    with _create_session(
        arguments, "consumer", settings.broker, settings.collection
    ) as spark:
        Consumer(spark, settings).run()


def _run_relay(arguments: argparse.Namespace) -> None:
    """Run the producer and the consumer together, on one topic."""
    producer_cfg = _load_settings(ProducerSettings, arguments)
    consumer_cfg = _load_settings(ConsumerSettings, arguments)
    with _create_session(
        arguments, "relay", producer_cfg.broker, consumer_cfg.collection
    ) as spark:
        relay(spark, producer_cfg, consumer_cfg)


def _run_import(arguments: argparse.Namespace) -> None:
    """Load exported feed files, and set the bad lines aside."""
    with _create_session(arguments, "import") as spark:
        lines_df = import_lines(
            Folder(spark, arguments.landing), Folder(spark, arguments.output)
        )
        lines_df.groupBy("status").count().show()


def _run_view(arguments: argparse.Namespace) -> None:
    """Bring a live view up to date, or keep it so."""
    view_cls = discover_live_views()[arguments.view]
    for source, flag in ((FEED, "feed"), (TOPICS, "broker")):
        if source in view_cls.inputs and not getattr(arguments, flag):
            raise SystemExit(f"postflow: {arguments.view} needs --{flag}")

    def read_stream(spark: SparkSession, source: str):
        if source == FEED:
            return stream_feed(spark, arguments.feed)
        topics = open_topics(spark, arguments.broker, batch_bytes=view_cls.batch_bytes)
        return topics.stream(arguments.topic)

    with _create_session(arguments, arguments.view, arguments.broker or "") as spark:
        view = view_cls(Folder(spark, arguments.folder))
        view.job(*(read_stream(spark, source) for source in view_cls.inputs)).run(
            arguments.follow
        )
        view.read().show(PREVIEW_ROW_LIMIT, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    """Run a job over the stored tables."""
    job = jobs()[arguments.job]
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    if unknown := dict(arguments.set).keys() - params.keys():
        raise SystemExit(
            f"postflow: {arguments.job} takes {list(params)}, not {sorted(unknown)}"
        )
    kwargs = {
        name: parse_setting(params[name].annotation, text)
        for name, text in arguments.set
    }
    with _create_session(arguments, arguments.job) as spark:
        result_df = job(spark, arguments.data, **kwargs)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(PREVIEW_ROW_LIMIT, truncate=False)


def _list_catalog(arguments: argparse.Namespace) -> None:
    """List the jobs and the live views."""
    for heading, entries in (("Jobs", jobs()), ("Live views", discover_live_views())):
        print(f"{heading}:")
        for name, entry in entries.items():
            print(f"  {name:34}{inspect.getdoc(entry).splitlines()[0]}")
