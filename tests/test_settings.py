"""Settings from arguments and the environment. Hosts and passwords are made up for the tests."""

from datetime import datetime

import pytest

from postflow.settings import ConsumerSettings, ProducerSettings, parse_setting
from tests.support import at

PLACES = {"broker": "topics", "collection": "posts", "checkpoint": "state"}


def test_consumer_settings_load_from_standard_env_vars():
    environ = {
        "KAFKA_BROKER": "kafka.example:9092",
        "KAFKA_TOPIC": "news",
        "MONGODB_URI": "mongodb://db.example",
        "MONGO_DB": "site",
        "MONGODB_COLLECTION": "posts",
    }
    assert ConsumerSettings.from_env(environ, checkpoint="state") == ConsumerSettings(
        broker="kafka://kafka.example:9092",
        topic="news",
        collection="mongodb://db.example",
        sink_options={"database": "site", "collection": "posts"},
        checkpoint="state",
    )


def test_env_credentials_are_added_to_connection_uri():
    credentials = {"MONGO_USER": "ann", "MONGO_PASSWORD": "made/up@"}
    environ = {"MONGODB_URI": "mongodb://db.example", **credentials}
    settings = ConsumerSettings.from_env(environ, broker="topics", checkpoint="state")
    assert settings.collection == "mongodb://ann:made%2Fup%40@db.example"


def test_precedence_is_arguments_then_postflow_then_standard_env_vars():
    environ = {"KAFKA_TOPIC": "customary", "POSTFLOW_TOPIC": "own"}
    assert ConsumerSettings.from_env(environ, **PLACES).topic == "own"
    assert ConsumerSettings.from_env(environ, **PLACES, topic="given").topic == "given"


def test_missing_setting_error_names_env_var():
    with pytest.raises(ValueError, match="POSTFLOW_FEED"):
        ProducerSettings.from_env({}, broker="topics", checkpoint="state")


def test_pace_seconds_defaults_to_two():
    assert (
        ProducerSettings(feed="feed", broker="topics", checkpoint="state").pace_seconds
        == 2
    )


@pytest.mark.parametrize(
    ("kind", "text", "value"),
    [
        (bool, "Yes", True),
        (int | None, "", None),
        (int | None, "5", 5),
        (datetime, "2025-04-14", at()),
        (datetime, "2025-04-14T02:00+02:00", at()),
        (tuple[int, ...], "1,2", (1, 2)),
        (dict[str, str], '{"format": "json"}', {"format": "json"}),
    ],
)
def test_parses_setting_by_type(kind, text, value):
    assert parse_setting(kind, text) == value


@pytest.mark.parametrize(
    "changes", [{"on_error": "retry"}, {"exactly_once": True}, {"batch_limit": 0}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        ConsumerSettings(**PLACES, **changes)
