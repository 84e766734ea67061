"""Validate messages against an event contract that declares required fields, their types and allowed values."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from fleetgauge.functions import payload
from fleetgauge.functions.times import MAX_EPOCH, MIN_EPOCH
from fleetgauge.operators.codec import with_column_evaluated_once
from fleetgauge.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

ACTIVE_CONTRACT_VERSION = "1.0"

# Possible results of applying a rule to a message. During validation, each status is encoded as its index here.
VALIDATION_STATUSES = ("missing", "wrong_type", "out_of_domain", "valid")
_MISSING, _WRONG_TYPE, _OUT_OF_DOMAIN, _VALID = range(len(VALIDATION_STATUSES))

# Rules are embedded in the query plan, which works for a hand-written contract but not for a large data table.
MAX_RULES = 10_000

# Supported contract field types, mapped to the Spark types used to parse them.
_FIELD_TYPES = {
    "string": StringType(),
    "float": FloatType(),
    "datetime": DoubleType(),
    "enum": StringType(),
}


@dataclass(frozen=True)
class FieldConstraint:
    """Type and domain constraint on a single field. Most constraints are shared across contract versions."""

    field_role: str
    field_name: str
    field_type: str
    allowed_values: tuple[str, ...]

    def verdict(self, token: Column) -> Column:
        """Validate a field's token and return the result as an index into ``VALIDATION_STATUSES``."""
        has_expected_type = (
            payload.is_string
            if _FIELD_TYPES[self.field_type] == StringType()
            else payload.is_number
        )
        failure_status = F.when(token.isNull(), _MISSING).when(
            ~has_expected_type(token), _WRONG_TYPE
        )
        return failure_status.when(self._in_domain(token), _VALID).otherwise(
            _OUT_OF_DOMAIN
        )

    def _in_domain(self, token: Column) -> Column:
        if self.field_type == "enum":
            return token.isin(
                [
                    payload.STRING_MARKER + value
                    for value in self.allowed_values
                    if value is not None
                ]
            )
        if self.field_type == "datetime":
            return token.try_cast("double").between(MIN_EPOCH, MAX_EPOCH)
        return F.lit(True)


@dataclass(frozen=True)
class ContractRule:
    """A field constraint in a specific contract version."""

    rule_id: int
    contract_version: str
    check: FieldConstraint


def load_rules(contract: DataFrame, version: str | None = None) -> list[ContractRule]:
    """Load rules from a table matching ``schemas.CONTRACT_RULE_SCHEMA``, optionally filtered to one version."""
    selected_rules = (
        contract
        if version is None
        else contract.filter(F.col("contract_version") == version)
    )
    rows = selected_rules.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"A contract table with more than {MAX_RULES} rules is probably the wrong table"
        )
    return [
        ContractRule(
            row.rule_id,
            row.contract_version,
            FieldConstraint(
                row.field_role,
                row.field_name,
                row.field_type,
                tuple(row.allowed_values or ()),
            ),
        )
        for row in sorted(rows, key=lambda row: row.rule_id)
    ]


def filter_supported_rules(rules: Sequence[ContractRule]) -> list[ContractRule]:
    """Return only the rules with a supported field type."""
    return [rule for rule in rules if rule.check.field_type in _FIELD_TYPES]


def build_body_schema(rules: Sequence[ContractRule]) -> StructType:
    """Build the schema for parsing message bodies from the rules of one contract version."""
    constraints = [
        rule.check
        for rule in filter_supported_rules(rules)
        if rule.check.field_role != "key"
    ]
    return StructType(
        [
            StructField(constraint.field_name, _FIELD_TYPES[constraint.field_type])
            for constraint in constraints
        ]
    )


def get_extra_fields(rules: Sequence[ContractRule]) -> dict[str, str]:
    """Map body fields beyond the standard four to "float" or "string". A field's first rule takes precedence."""
    fields = {}
    for constraint in (rule.check for rule in rules):
        is_standard = constraint.field_name in (*payload.NUMERIC_FIELDS, "status")
        if (
            constraint.field_role == "body"
            and constraint.field_type in ("float", "string", "enum")
            and not is_standard
        ):
            fields.setdefault(
                constraint.field_name,
                _FIELD_TYPES[constraint.field_type].simpleString(),
            )
    return fields


def get_extra_column_name(field_name: str, type_name: str) -> str:
    """Return the column name for an extra field, such as ``humidity_float``.

    The name includes the type so that a type change in a later version cannot make older files unreadable. Uppercase
    and special characters are hex-escaped, since Spark would resolve ``Level`` and ``level`` to the same column.
    """
    return re.sub(
        "[^a-z0-9_]", lambda match: f"${ord(match[0]):x}$", f"{field_name}_{type_name}"
    )


def with_extra_fields(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a column, named by ``get_extra_column_name``, for each field from ``get_extra_fields``.

    Floats are decoded like ``temperature`` and strings like ``status``.
    """
    body = F.col("msg_value")
    columns = {
        name: get_extra_column_name(name, type_name)
        for name, type_name in fields.items()
    }
    strings = payload.parse_field_strings(body, list(columns), list(columns.values()))
    tokens = payload.parse_field_tokens(body, list(columns), list(columns.values()))

    def decode_field(name: str) -> Column:
        text = F.col("_texts")[columns[name]]
        token = payload.get_token(F.col("_tokens"), columns[name])
        return payload.as_float(token) if fields[name] == "float" else text

    parsed = messages.withColumns({"_texts": strings, "_tokens": tokens})
    return parsed.select(
        *messages.columns,
        *[decode_field(name).alias(column) for name, column in columns.items()],
    )


def count_violations(messages: DataFrame, rules: Sequence[ContractRule]) -> DataFrame:
    """Count messages by validation status for each rule.

    A single pass groups messages by their combination of statuses, which has low cardinality in practice.
    """
    validated, statuses = _evaluate_constraints(messages, rules)
    combination_counts = validated.groupBy(*statuses.values()).count()
    totals = {
        constraint: [
            F.sum(F.when(status == status_code, F.col("count")))
            for status_code in range(len(VALIDATION_STATUSES))
        ]
        for constraint, status in statuses.items()
    }
    rule_structs = [
        F.struct(
            F.lit(rule.rule_id),
            F.lit(rule.contract_version),
            F.lit(rule.check.field_name),
            *totals[rule.check],
        )
        for rule in filter_supported_rules(rules)
    ]
    count_fields = ", ".join(f"num_{name} bigint" for name in VALIDATION_STATUSES)
    result_schema = f"array<struct<rule_id bigint, contract_version string, field_name string, {count_fields}>>"
    return (
        combination_counts.agg(
            F.array(*rule_structs).cast(result_schema).alias("rules")
        )
        .select(F.inline("rules"))
        .fillna(0)
    )


def violations(messages: DataFrame, rules: Sequence[ContractRule]) -> DataFrame:
    """Return one row per message and violated rule."""
    validated, statuses = _evaluate_constraints(messages, rules)
    rule_structs = [
        F.struct(
            F.lit(rule.rule_id),
            F.lit(rule.check.field_name),
            statuses[rule.check].alias("verdict"),
        )
        for rule in filter_supported_rules(rules)
    ]
    result_schema = "array<struct<rule_id bigint, field_name string, verdict int>>"
    rule_results = validated.filter(~_all_valid(statuses)).select(
        *POSITION_COLUMNS, F.inline(F.array(*rule_structs).cast(result_schema))
    )
    failures = rule_results.filter(F.col("verdict") != _VALID)
    return failures.withColumn(
        "violation", F.get(F.lit(list(VALIDATION_STATUSES)), "verdict")
    ).drop("verdict")


def conforming(messages: DataFrame, rules: Sequence[ContractRule]) -> DataFrame:
    """Return the messages with no rule violations, unchanged."""
    validated, statuses = _evaluate_constraints(messages, rules)
    return validated.filter(_all_valid(statuses)).select(*MESSAGE_COLUMNS)


def detect_field_drift(messages: DataFrame, rules: Sequence[ContractRule]) -> DataFrame:
    """Report each observed top-level field and JSON type, and whether ``rules`` declare the field."""
    fields = F.col("fields")
    name = F.col("name")
    token = F.col("token")
    parsed = with_column_evaluated_once(
        messages, "fields", payload.parse_token_map(F.col("msg_value"))
    )
    has_duplicate_keys = F.size(F.array_distinct(F.map_keys(fields))) < F.size(fields)
    bodies = parsed.select(
        "broker_time",
        "fields",
        payload.decode_key(F.col("msg_key")).alias("device_id"),
        F.when(has_duplicate_keys, F.reverse(F.map_keys(fields))).alias(
            "names_backwards"
        ),
    )
    entries = bodies.select("*", F.posexplode(fields).alias("place", "name", "token"))
    last_index = F.size("names_backwards") - F.array_position("names_backwards", name)
    deduplicated = entries.filter(
        F.col("names_backwards").isNull() | (F.col("place") == last_index)
    )
    group_keys = [
        payload.string_content(name).alias("field_name"),
        payload.json_type(token).alias("json_type"),
    ]
    field_stats = deduplicated.groupBy(*group_keys).agg(
        F.count("*").alias("num_messages"),
        F.count_distinct("device_id").alias("num_devices"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    declared_fields = [
        rule.check.field_name for rule in rules if rule.check.field_role == "body"
    ]
    return field_stats.withColumn("declared", F.col("field_name").isin(declared_fields))


def _evaluate_constraints(
    messages: DataFrame, rules: Sequence[ContractRule]
) -> tuple[DataFrame, dict[FieldConstraint, Column]]:
    """Return the messages with a validation status column per distinct constraint, and a constraint-to-column map."""
    constraints = list(
        dict.fromkeys(rule.check for rule in filter_supported_rules(rules))
    )
    aliases = {
        constraint.field_name: f"field{i}"
        for i, constraint in enumerate(constraints)
        if constraint.field_role != "key"
    }
    tokens = payload.parse_field_tokens(
        F.col("msg_value"), list(aliases), list(aliases.values())
    )

    def get_field_token(constraint: FieldConstraint) -> Column:
        if constraint.field_role == "key":
            return F.concat(
                F.lit(payload.STRING_MARKER), payload.decode_key(F.col("msg_key"))
            )
        return payload.get_token(F.col("tokens"), aliases[constraint.field_name])

    statuses = {
        f"verdict{i}": constraint.verdict(get_field_token(constraint))
        for i, constraint in enumerate(constraints)
    }
    return with_column_evaluated_once(messages, "tokens", tokens).withColumns(
        statuses
    ), dict(zip(constraints, map(F.col, statuses)))


def _all_valid(statuses: dict[FieldConstraint, Column]) -> Column:
    return reduce(and_, [status == _VALID for status in statuses.values()], F.lit(True))
