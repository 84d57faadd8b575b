"""Producer and consumer settings, loaded from arguments or environment variables.

Each field ``name`` can be set by the variable ``POSTFLOW_NAME``. Addresses and passwords have no
hardcoded defaults.
"""

import json
import os
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, Self, get_args, get_origin
from urllib.parse import quote

from postflow.functions.clock import as_utc
from postflow.functions.wire import JSON_FORMATTERS
from postflow.sinks.collections import TIMEOUT_MS
from postflow.sources.topics import KAFKA_SCHEME, DeliveryGuarantees
from postflow.storage import BATCH_BYTES

TOPIC = "posts"
BATCH_INTERVAL_SECONDS = 2.0
ERROR_POLICIES = ("skip", "fail")

_BOOLEAN_VALUES = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}


def parse_setting(kind: Any, text: str) -> Any:
    """Parse ``text`` as the annotated type ``kind``. Empty text is ``None`` for optional types."""
    if isinstance(kind, UnionType):
        if not text:
            return None
        kind = next(
            member_type for member_type in get_args(kind) if member_type is not NoneType
        )
    if kind is bool:
        if text.lower() not in _BOOLEAN_VALUES:
            raise ValueError(f"expected true or false, not {text!r}")
        return _BOOLEAN_VALUES[text.lower()]
    if kind is datetime:
        return as_utc(datetime.fromisoformat(text))
    if get_origin(kind) is tuple:
        return tuple(parse_setting(get_args(kind)[0], part) for part in text.split(","))
    return json.loads(text) if get_origin(kind) is dict else kind(text)


def _read_standard_env_settings(environ: Mapping[str, str]) -> dict[str, Any]:
    """Read settings from the environment variables common in Kafka and MongoDB deployments."""

    def get_first_env(*names: str) -> str | None:
        return next((environ[name] for name in names if environ.get(name)), None)

    brokers = get_first_env("KAFKA_BOOTSTRAP_SERVERS", "KAFKA_BROKER")
    password = environ.get("MONGO_PASSWORD", "")
    mongo_options = {
        "database": get_first_env("MONGODB_DATABASE", "MONGO_DB"),
        "collection": get_first_env("MONGODB_COLLECTION", "MONGO_COLLECTION"),
    }
    settings = {
        "broker": brokers and KAFKA_SCHEME + brokers,
        "topic": get_first_env("KAFKA_TOPIC"),
        "collection": _with_credentials(
            get_first_env("MONGODB_URI"), get_first_env("MONGO_USER"), password
        ),
        "sink_options": {name: value for name, value in mongo_options.items() if value},
    }
    return {name: value for name, value in settings.items() if value}


def _with_credentials(uri: str | None, user: str | None, password: str) -> str | None:
    """Add URL-encoded credentials to a URI that does not already contain any."""
    if not (uri and user) or "@" in uri:
        return uri
    return uri.replace(
        "://", f"://{quote(user, safe='')}:{quote(password, safe='')}@", 1
    )


def _setting_field(help_text: str, default: Any = MISSING, **field_kwargs: Any) -> Any:
    return field(default=default, metadata={"help": help_text}, **field_kwargs)


@dataclass(frozen=True, kw_only=True)
class StageSettings:
    """Settings shared by the producer and the consumer."""

    broker: str = _setting_field("where the topics are: kafka://host:port or a folder")
    checkpoint: str = _setting_field("durable folder for this stage's progress")
    topic: str | None = _setting_field(
        "the topic; empty lets a consumer read all topics", TOPIC
    )
    follow: bool = _setting_field(
        "keep running instead of stopping once caught up", False
    )
    preview: bool = _setting_field(
        "print the size and the first rows of each batch", False
    )

    @classmethod
    def from_env(
        cls, environ: Mapping[str, str] = os.environ, **overrides: Any
    ) -> Self:
        """Load settings by precedence: arguments, ``POSTFLOW_*``, then standard variables."""
        values = dict(overrides)
        standard_settings = _read_standard_env_settings(environ)
        for setting in fields(cls):
            env_var = f"POSTFLOW_{setting.name.upper()}"
            if setting.name in overrides:
                continue
            if env_var in environ:
                values[setting.name] = parse_setting(setting.type, environ[env_var])
            elif setting.name in standard_settings:
                values[setting.name] = standard_settings[setting.name]
            elif setting.default is MISSING and setting.default_factory is MISSING:
                raise ValueError(f"{setting.name} is not set: pass it or set {env_var}")
        return cls(**values)


@dataclass(frozen=True, kw_only=True)
class ProducerSettings(StageSettings):
    feed: str = _setting_field("folder in which the feed lands")
    feed_format: str = _setting_field(
        "format of the feed's files: parquet or json", "parquet"
    )
    channel: str | None = _setting_field("publish only this channel", None)
    keyed: bool = _setting_field("use the post id as the message key", False)
    changes_only: bool = _setting_field("never send the same six values twice", False)
    forget_after: str | None = _setting_field(
        "how long to remember what was sent, as in '7 days'", None
    )
    layout: str = _setting_field("payload layout: compact or indented", "compact")
    partitions: int | None = _setting_field(
        "spread messages over this many partitions", None
    )
    pace_seconds: float = _setting_field(
        "least time between two batches", BATCH_INTERVAL_SECONDS
    )
    files_per_batch: int | None = _setting_field("most feed files in one batch", None)
    acks: str = _setting_field(
        "replicas that must acknowledge a message", DeliveryGuarantees.acks
    )
    retries: int = _setting_field(
        "attempts after a failed send", DeliveryGuarantees.retries
    )
    retry_backoff_ms: int = _setting_field(
        "pause before a new attempt", DeliveryGuarantees.retry_backoff_ms
    )

    def __post_init__(self) -> None:
        if not self.topic:
            raise ValueError("a producer needs a topic")
        if self.layout not in JSON_FORMATTERS:
            raise ValueError(
                f"layout must be one of {tuple(JSON_FORMATTERS)}, not {self.layout!r}"
            )


@dataclass(frozen=True, kw_only=True)
class ConsumerSettings(StageSettings):
    collection: str = _setting_field(
        "where posts go: a MongoDB address or a folder", repr=False
    )
    sink_options: dict[str, str] = _setting_field(
        "writer options, as JSON", default_factory=dict
    )
    sink_timeout_ms: int = _setting_field("how long to wait for a database", TIMEOUT_MS)
    on_error: str | None = _setting_field(
        "after a sink error: skip the batch (default with one sink), or fail and replay it",
        None,
    )
    stamp_column: str = _setting_field(
        "name of the processing time column", "processing_time"
    )
    extra_fields: str | None = _setting_field(
        "more keys to read, such as 'flair string'", None
    )
    keep_position: bool = _setting_field(
        "store topic, partition, offset, send time and batch", False
    )
    exactly_once: bool = _setting_field("a replayed batch leaves no second copy", False)
    quarantine: str | None = _setting_field(
        "folder that takes corrupt messages instead", None
    )
    archive: str | None = _setting_field(
        "folder that also takes every raw record", None
    )
    progress_log: str | None = _setting_field(
        "folder for each batch's offsets and outcome", None
    )
    name: str = _setting_field(
        "what this consumer is called in the progress log", "main"
    )
    start_time: datetime | None = _setting_field(
        "begin at this time, not at the earliest record", None
    )
    batch_limit: int | None = _setting_field("most records in one batch", None)
    batch_bytes: int | None = _setting_field(
        "most bytes of a folder topic in one batch", BATCH_BYTES
    )
    pace_seconds: float = _setting_field("least time between two batches", 0.0)

    def __post_init__(self) -> None:
        if self.on_error not in (None, *ERROR_POLICIES):
            raise ValueError(
                f"on_error must be one of {ERROR_POLICIES}, not {self.on_error!r}"
            )
        if self.exactly_once and self.on_error != "fail":
            raise ValueError(
                "exactly_once needs on_error 'fail': a skipped batch is lost"
            )
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError("batch_limit must be at least 1")
