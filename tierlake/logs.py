"""Structured job logging in the JSON Lines format read by :mod:`tierlake.monitoring.runs`."""

import json
import logging
from datetime import UTC, datetime

LOGGER = logging.getLogger("tierlake")
LOGGER.addHandler(logging.NullHandler())


def configure_logging(level: str = "INFO") -> None:
    """Configure message-only log output and set the library's log level."""
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(level.upper())


def log_event(event: str, level: int = logging.INFO, **fields: object) -> None:
    """Log an event as JSON with its timestamp, level and any extra fields."""
    record = {
        **fields,
        "event": event,
        "timestamp": datetime.now(UTC).isoformat(),
        "level": logging.getLevelName(level).lower(),
    }
    LOGGER.log(level, json.dumps(record, default=str))
