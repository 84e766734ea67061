"""Shared configuration for jobs that run together: topic, paths and job parameters."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from fleetgauge.operators.trimming import FRACTION, MIN_EVENTS, SIGMAS
from fleetgauge.operators.windows import ALLOWED_LATENESS, WINDOW_LENGTH
from fleetgauge.sources.documents import read_document
from fleetgauge.sources.minute_table import MINUTE_PARTITIONS
from fleetgauge.sources.storage import join_path
from fleetgauge.sources.topic import LATEST, Topic, parse_topic
from fleetgauge.streaming.lifecycle import TRIGGER

_PATH_KEYS = (
    "archive",
    "archive_checkpoint",
    "minute_table",
    "minute_checkpoint",
    "report",
)


@dataclass(frozen=True)
class Settings:
    """Deployment inputs, outputs and parameters. Stream metrics are recorded only if the ``metrics`` path is set."""

    topic: Topic
    archive: str
    archive_checkpoint: str
    minute_table: str
    minute_checkpoint: str
    report: str
    metrics: str | None = None
    s3_endpoint: str | None = None
    trigger: str = TRIGGER
    start: str = LATEST
    minute_partitions: Sequence[str] = MINUTE_PARTITIONS
    window_length: str = WINDOW_LENGTH
    lateness: str = ALLOWED_LATENESS
    max_lead_seconds: int | None = None
    min_events: int = MIN_EVENTS
    sigmas: float = SIGMAS
    fraction: float = FRACTION
    report_interval_seconds: float = 3600

    @classmethod
    def under(cls, root: str, **overrides) -> "Settings":
        """Build settings whose required paths default to subdirectories of ``root``."""
        return cls(**{name: join_path(root, name) for name in _PATH_KEYS} | overrides)


def load_settings(path: str, spark: SparkSession | None = None) -> Settings:
    """Load a config file keyed by ``Settings`` field names. An optional ``root`` key provides default paths."""
    config = read_document(path, spark)
    config["topic"] = parse_topic(config["topic"])
    numeric_fields = {
        field.name: field.type
        for field in fields(Settings)
        if field.type in (int, float)
    }
    config |= {
        name: field_type(config[name])
        for name, field_type in numeric_fields.items()
        if name in config
    }
    return Settings.under(**config) if "root" in config else Settings(**config)
