"""Load pipe-delimited billing lines into the typed monthly revenue schema."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.dates import ISO_DATE
from slopewise.sources.stored import StoredTable
from slopewise.sources.workspace import cached


class Field(NamedTuple):
    name: str
    kind: str
    sql_type: str
    required: bool = False

    @property
    def text(self) -> str:
        """The name of the column that holds the field's string value before casting."""
        return f"_{self.name}"


# The fields of a line, in order.
FIELDS = (
    Field("crm_subscription_id", "id", "bigint", required=True),
    Field("analytic_id", "id", "bigint"),
    Field("register_date", "date", "date"),
    Field("month_id", "date", "date", required=True),
    Field("voice_rev", "amount", "decimal(12,2)"),
    Field("data_rev", "amount", "decimal(12,2)"),
    Field("sms_rev", "amount", "decimal(12,2)"),
    Field("roaming_rev", "amount", "double"),
)
FIELD_NAMES = [field.name for field in FIELDS]

# Validation regex for each field kind. The first kind that fails becomes the reject reason.
PATTERNS = {
    "id": r"\A[0-9]{1,18}\z",
    "date": ISO_DATE,
    "amount": r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z",
}
# Strings accepted as null in optional fields, by field kind.
NULL_MARKERS = {"id": ("",), "date": ("",), "amount": ("", "NaN")}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed fields and add `reject_reason`. Malformed lines never raise.

    The reason is `shape`, `id`, `date` or `amount`, or null for a valid line. The typed fields
    are only meaningful for valid lines.
    """
    # One extra token is enough to detect a line with too many fields.
    tokens = F.split("raw_line", r"\|", len(FIELDS) + 1)
    raw_fields = {
        field.text: F.trim(F.get("_pieces", i)) for i, field in enumerate(FIELDS)
    }
    reason = F.when(F.isnull("raw_line") | (F.size("_pieces") != len(FIELDS)), "shape")
    for kind in PATTERNS:
        invalid_conditions = (
            _is_invalid(field) for field in FIELDS if field.kind == kind
        )
        reason = reason.when(reduce(or_, invalid_conditions), kind)
    return (
        lines.withColumn("_pieces", tokens)
        .withColumns(raw_fields)
        .withColumns({field.name: _cast_field(field) for field in FIELDS})
        .withColumn("reject_reason", reason)
        .drop("_pieces", *raw_fields)
    )


def ingest(lines: DataFrame, records: StoredTable, quarantine: StoredTable) -> None:
    """Append valid lines to `records` and rejected lines, in raw form, to `quarantine`.

    The load is idempotent: each table only inserts lines whose `line_id` it does not already have,
    so it is safe to retry, even after a failure between the two writes.
    """
    is_valid = F.isnull("reject_reason")
    with cached(parse_lines(lines)) as parsed:
        records.insert_missing(
            parsed.filter(is_valid).select("line_id", *FIELD_NAMES), ["line_id"]
        )
        rejected = parsed.filter(~is_valid).select(*lines.columns, "reject_reason")
        quarantine.insert_missing(rejected, ["line_id"])


def build_load_report(records: StoredTable, quarantine: StoredTable) -> DataFrame:
    """Return one row per ingested line, with either its reject reason or its typed fields."""
    rejected = quarantine.read().select("line_id", "reject_reason")
    return rejected.unionByName(records.read(), allowMissingColumns=True)


def _cast_field(field: Field) -> Column:
    raw_value = F.col(field.text)
    return F.when(
        raw_value.rlike(PATTERNS[field.kind]), raw_value.try_cast(field.sql_type)
    )


def _is_invalid(field: Field) -> Column:
    if field.required:
        return F.isnull(field.name)
    return F.isnull(field.name) & ~F.col(field.text).isin(*NULL_MARKERS[field.kind])
