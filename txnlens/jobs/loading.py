"""Load CSV exports into typed tables and validate them before loading."""

from pyspark.sql import DataFrame

from txnlens.functions.parsing import narrowest_type_index, type_name
from txnlens.functions.values import string_array_literal
from txnlens.operators.frames import (
    aggregate,
    project,
    project_once,
    repartition_if_small,
)
from txnlens.schema import FIELD_TYPES, FIELDS, LABEL, MONEY_COLUMNS
from txnlens.session import checkpoint
from txnlens.sources.exports import (
    field_text_expr,
    has_label,
    parse_fields,
    split_lines,
)
from txnlens.sources.published import PublishedTable

_VALIDATION_CATEGORIES = (
    "blank_lines",
    "header_lines",
    "malformed_lines",
    "bad_label",
    "empty_money",
    "bad_money",
    "usable_lines",
)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line of a batch or stream a ``status``: loaded, quarantined or skipped.

    Loaded lines are parsed into eleven typed fields, with ``confirmed_fraud`` set if the label is
    exactly '1'. Lines with the wrong field count are quarantined, and header or blank lines are
    skipped. Both keep their raw text in ``line``.
    """
    classified_df = project(
        split_lines(lines_df),
        "line_id",
        "file_name",
        status="CASE kind WHEN 'record' THEN 'loaded' WHEN 'malformed' THEN 'quarantined' "
        "ELSE 'skipped' END",
        confirmed_fraud=f"kind = 'record' AND {field_text_expr(LABEL)} = '1'",
        line="if(kind = 'record', NULL, line)",
        fields="if(kind = 'record', fields, NULL)",
    )
    return parse_fields(
        classified_df, ["line_id", "file_name", "status", "confirmed_fraud", "line"]
    )


def load_exports(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Publish the classified lines to ``output_path``, partitioned by status, and return them.

    Loaded and quarantined rows come from a single scan and are published atomically, so they are
    always consistent. Rerunning the load replaces both.
    """
    classified_df = classify_lines(repartition_if_small(lines_df))
    return PublishedTable(lines_df.sparkSession, output_path).publish(
        classified_df, partition_by=["status"]
    )


def get_loaded_transactions(classified_df: DataFrame) -> DataFrame:
    """Return the successfully loaded transactions."""
    return project(classified_df.filter("status = 'loaded'"), "line_id", *FIELDS)


def get_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file names."""
    return project(
        classified_df.filter("status = 'quarantined'"), "line_id", "file_name", "line"
    )


def compute_file_totals(classified_df: DataFrame) -> DataFrame:
    """Return line counts by status, the fraud count and the total amount for each file."""
    return aggregate(
        classified_df,
        ["file_name"],
        **{
            status: f"count_if(status = '{status}')"
            for status in ("loaded", "quarantined", "skipped")
        },
        frauds="count_if(confirmed_fraud)",
        total_amount="coalesce(sum(amount), 0D)",
    )


def validate_exports(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines usable for training, and the rest by their first failed check."""
    has_empty_money = " OR ".join(
        f"{field_text_expr(name)} = ''" for name in MONEY_COLUMNS
    )
    category_expr = f"""CASE
        WHEN kind != 'record' THEN concat(kind, '_lines')
        WHEN NOT {has_label()} THEN 'bad_label'
        WHEN {has_empty_money} THEN 'empty_money'
        WHEN {" OR ".join(f"{name} IS NULL" for name in MONEY_COLUMNS)} THEN 'bad_money'
        ELSE 'usable_lines' END"""
    money_types = {name: FIELD_TYPES[name] for name in MONEY_COLUMNS}
    parsed_df = parse_fields(
        split_lines(repartition_if_small(lines_df)),
        ["file_name", "kind", "fields"],
        money_types,
    )
    return aggregate(
        project_once(parsed_df, "file_name", verdict=category_expr),
        ["file_name"],
        total_lines="count(*)",
        **{
            category: f"count_if(verdict = '{category}')"
            for category in _VALIDATION_CATEGORIES
        },
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty count and narrowest type per file and field, plus the overall type."""
    records_df = split_lines(repartition_if_small(lines_df)).filter("kind = 'record'")
    values_df = project(
        records_df, "file_name", "posexplode(fields) AS (position, text)"
    )
    value_types_df = project(
        values_df, "file_name", "position", width=narrowest_type_index("trim(text)")
    )
    file_types_df = checkpoint(
        aggregate(
            value_types_df,
            ["file_name", "position"],
            filled="count(width)",
            width="max(width)",
        )
    )
    overall_types_df = aggregate(file_types_df, ["position"], widest="max(width)").hint(
        "broadcast"
    )
    return project(
        file_types_df.join(overall_types_df, "position"),
        "file_name",
        f"{string_array_literal(FIELDS)}[position] AS field",
        "filled",
        file_type=type_name("width"),
        overall_type=type_name("widest"),
    )
