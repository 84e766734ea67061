"""Read and write CSV reports with a header, using options that round-trip every device ID exactly."""

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.sources import storage

# Use standard CSV quoting and disable the whitespace trimming that Spark's writer applies by default.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report, refusing to overwrite anything but a previous report. Nulls are written as empty fields."""
    if not all(
        fnmatch(name, "part-*.csv")
        for name in storage.list_visible_names(report_df.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier report, and is left as it is"
        )
    report_df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def read_report(
    spark: SparkSession, path: str, schema: str = schemas.PERCENTILE_REPORT_SCHEMA
) -> DataFrame:
    """Read a report. Device IDs are never null, so an empty ID field is read as an empty string."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .schema(schema)
        .csv(path)
        .fillna({"device_id": ""})
    )
