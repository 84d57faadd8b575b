"""Shared helpers for configuring a consumer of the retained log."""

from typing import Any

from postflow.schemas import POST_FIELDS
from postflow.settings import ConsumerSettings
from postflow.sources.tables import table_path
from postflow.storage import Folder

POSITIONED_POST_COLUMNS = ("msg_partition", "msg_offset", *POST_FIELDS)
EXACTLY_ONCE_SETTINGS = {"exactly_once": True, "on_error": "fail"}


def build_consumer_settings(
    folder: Folder, broker: Folder | str, **overrides: Any
) -> ConsumerSettings:
    """Build consumer settings with the collection and checkpoint under ``folder``.

    Unless overridden, a sink error fails the job so that no batch is missing from the result.
    """
    return ConsumerSettings(
        broker=str(broker),
        collection=f"{folder}/collection",
        checkpoint=f"{folder}/checkpoint",
        **{"on_error": "fail", **overrides},
    )


def retained_log_address(data_dir: str) -> str:
    """Return the path of the retained log, for use as a broker address."""
    return table_path(data_dir, "topic_records")
