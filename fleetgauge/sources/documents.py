"""Readers for settings and event contract files in YAML, TOML or JSON."""

import json
import tomllib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas
from fleetgauge.sources import storage

DOCUMENT_SUFFIXES = (".yml", ".yaml", ".toml", ".json")


def read_document(path: str, spark: SparkSession | None = None) -> dict:
    """Parse a file based on its extension, reading locally or, given a session, from any path Spark supports.

    Only YAML requires a third-party package.
    """
    text = (
        Path(path).read_text(encoding="utf-8")
        if spark is None
        else storage.read_text(spark, path)
    )
    if path.endswith(".toml"):
        return tomllib.loads(text)
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"Reading {path} needs PyYAML; TOML and JSON work without it"
        ) from error
    return yaml.safe_load(text)


def read_contract(spark: SparkSession, path: str) -> DataFrame:
    """Read rules with ``schemas.CONTRACT_RULE_SCHEMA`` from a Parquet table or a single-version contract file."""
    if not path.endswith(DOCUMENT_SUFFIXES):
        return spark.read.schema(schemas.CONTRACT_RULE_SCHEMA).parquet(path)
    contract = read_document(path)["event_schema"]
    field_specs = [
        ("key", contract["key"]),
        *[("body", field) for field in contract["fields"]],
    ]
    version = str(contract["version"])
    rules = [
        (
            rule_id,
            version,
            role,
            field["name"],
            field["type"],
            field.get("format"),
            field.get("values"),
        )
        for rule_id, (role, field) in enumerate(field_specs, start=1)
    ]
    return spark.createDataFrame(rules, schemas.CONTRACT_RULE_SCHEMA)
