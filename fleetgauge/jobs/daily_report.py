"""Jobs that write the daily percentile report as CSV."""

from pyspark.sql import SparkSession

from fleetgauge.operators.trimming import (
    FRACTION,
    MIN_EVENTS,
    SIGMAS,
    compute_trimmed_percentile,
)
from fleetgauge.session import configure_s3_endpoint
from fleetgauge.settings import Settings
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.report_csv import write_report
from fleetgauge.sources.storage import require_disjoint_paths
from fleetgauge.streaming.landing import start_raw_landing
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams


def write_daily_report(
    spark: SparkSession,
    archive: str,
    report: str,
    min_events: int = MIN_EVENTS,
    sigmas: float = SIGMAS,
    fraction: float = FRACTION,
) -> None:
    """Overwrite the CSV report of daily duration percentiles per device, excluding outliers and low-volume days."""
    require_disjoint_paths(spark, archive, report)
    write_report(
        compute_trimmed_percentile(
            read_archive(spark, archive), min_events, sigmas, fraction
        ),
        report,
    )


def run_daily_report(spark: SparkSession, settings: Settings) -> None:
    """Run ``write_daily_report`` with the paths and parameters from ``settings``."""
    parameters = (settings.min_events, settings.sigmas, settings.fraction)
    write_daily_report(spark, settings.archive, settings.report, *parameters)


def land_and_report(spark: SparkSession, settings: Settings) -> None:
    """Ingest new messages from the topic, then report on the full archive."""
    configure_s3_endpoint(spark, settings.s3_endpoint)
    landing_query = start_raw_landing(
        spark,
        settings.topic,
        settings.archive,
        settings.archive_checkpoint,
        AVAILABLE_NOW,
        settings.start,
    )
    await_streams([landing_query])
    run_daily_report(spark, settings)
