"""Read transaction CSV exports: a header line followed by eleven unquoted fields per line.

Exports are read as raw text because the jobs must account for every line. Spark's CSV reader would
pad or truncate lines with the wrong field count, silently drop blank lines and fail to detect
headers in the middle of a file.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructType

from txnlens.functions.parsing import parse_decimal, parse_integer
from txnlens.functions.values import finite_or_null, literal, quoted
from txnlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    project,
    project_once,
)
from txnlens.operators.skew import with_exclusive_prefix_sum
from txnlens.schema import FIELD_TYPES, FIELDS, LABEL, Features
from txnlens.session import checkpoint
from txnlens.sources.tables import SCHEMAS, get_batch_bytes

_GLOB = re.compile(r"[*?\[{]")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    strict: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read arbitrary CSV files with a header. If ``schema`` is omitted, an extra scan infers it.

    ``options`` are passed to Spark's CSV reader; quoted line breaks require ``multiLine=True``.
    Malformed lines are padded or truncated, or raise an error if ``strict`` is set.
    """
    defaults = {
        "header": True,
        "inferSchema": schema is None,
        "mode": _get_parse_mode(strict),
    }
    return spark.read.options(**defaults | options).csv(path, schema)


def parse_csv_lines(
    lines_df: DataFrame, columns: Sequence[str], strict: bool = False, **options: str
) -> DataFrame:
    """Parse raw lines like ``read_csv``, returning ``line_id`` and each of ``columns`` as a string.

    Blank lines and headers are skipped. A header is a line whose first field is the first column's
    name.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    record = from_csv("line", schema, {"mode": _get_parse_mode(strict)} | options)
    parsed_df = lines_df.filter("trim(line) != ''").select(
        "line_id", inline(array(record))
    )
    return parsed_df.filter(f"NOT trim({quoted(columns[0])}) <=> {literal(columns[0])}")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exports as (line_id, file_name, line), including headers.

    ``path`` points to CSV files or, if it ends in ``.parquet``, to a table with that schema.
    ``file_name`` is relative to the deepest directory of ``path`` that contains no wildcard. Lines
    are numbered consecutively across files in ``file_name`` order, so line IDs, and any data split
    derived from them, do not depend on how Spark partitions the input.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["txn_csv"]).parquet(path)
    lines_df = project(
        spark.read.text(path),
        file_name=_relative_path_expr(spark, path),
        piece="_metadata.file_block_start",
        counter="monotonically_increasing_id()",
        line="value",
    )
    return _assign_line_ids(lines_df)


def stream_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from CSV files as they arrive in a directory. ``line_id`` is always null."""
    text_df = spark.readStream.option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    ).text(path)
    file_name_expr = _relative_path_expr(spark, path)
    return project(
        text_df, line_id="bigint(NULL)", file_name=file_name_expr, line="value"
    )


def _get_parse_mode(strict: bool) -> str:
    return "FAILFAST" if strict else "PERMISSIVE"


def _relative_path_expr(spark: SparkSession, path: str) -> str:
    sc = spark.sparkContext
    source_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = source_path.getFileSystem(sc._jsc.hadoopConfiguration())
    base_dir = fs.makeQualified(source_path)
    while _GLOB.search(base_dir.toUri().getPath()) or fs.isFile(base_dir):
        base_dir = base_dir.getParent()
    prefix_regex = f"^[^/]*+(?://[^/]*)?+(?:/[^/]+){{{base_dir.depth()}}}/"
    return f"url_decode(replace(regexp_replace(_metadata.file_path, '{prefix_regex}', ''), '+', '%2B'))"


def _assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign consecutive line IDs. An extra scan counts lines per file split to avoid a shuffle."""
    split_keys = ["file_name", "piece"]
    counts_df = aggregate(lines_df, split_keys, n="count(*)", first="min(counter)")
    offsets_df = checkpoint(
        with_exclusive_prefix_sum(counts_df, split_keys, "n", checkpoint)
    )
    line_id_expr = """if(counter - first BETWEEN 0 AND n - 1, total_before + counter - first,
        raise_error('the files, or their division into tasks, changed after they were opened'))"""
    joined_df = lines_df.join(
        broadcast_if_small(offsets_df, offsets_df.count()), split_keys, "left"
    )
    return project(joined_df, f"{line_id_expr} AS line_id", "file_name", "line")


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add the ``fields`` array and the line's ``kind``: blank, header, malformed or record."""
    split_df = project_once(
        lines_df, "*", fields=f"split(line, ',', {len(FIELDS) + 1})"
    )
    kind_expr = f"""CASE
        WHEN trim(fields[0]) = '{FIELDS[0]}' THEN 'header'
        WHEN size(fields) = {len(FIELDS)} THEN 'record'
        WHEN size(fields) = 1 AND trim(fields[0]) = '' THEN 'blank'
        ELSE 'malformed' END"""
    return project(split_df, "*", kind=kind_expr)


def field_text_expr(name: str) -> str:
    """Return SQL for a trimmed field from ``split_lines``; null if the line has too few fields."""
    return f"trim(get(fields, {FIELDS.index(name)}))"


def has_label() -> str:
    """Return a SQL predicate that is true when the trimmed label field is exactly '0' or '1'."""
    return f"({field_text_expr(LABEL)} IN ('0', '1'))"


def parse_fields(
    split_df: DataFrame,
    keep_cols: Sequence[str],
    types: Mapping[str, str] = FIELD_TYPES,
) -> DataFrame:
    """Parse fields from ``split_lines`` into typed columns. Empty or invalid values become null."""
    parsers = {
        "int": parse_integer,
        "double": parse_decimal,
        "string": "nullif({}, '')".format,
    }
    parse_exprs = {
        name: parsers[dtype](field_text_expr(name)) for name, dtype in types.items()
    }
    finite_exprs = {
        name: finite_or_null(name) if types[name] == "double" else name
        for name in types
    }
    return project(
        project_once(split_df, *keep_cols, **parse_exprs), *keep_cols, **finite_exprs
    )


def parse_labelled_records(
    lines_df: DataFrame, features: Features, string_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_id``, the features and the label for every record labelled '0' or '1'.

    ``string_cols`` lists additional fields to keep as strings.
    """
    records_df = split_lines(lines_df).filter(
        f"size(fields) = {len(FIELDS)} AND {has_label()}"
    )
    columns = (*string_cols, *features.names)
    types = {
        name: "double" if name in features.numeric else "string" for name in columns
    }
    return parse_fields(records_df, ["line_id"], {**types, LABEL: "int"})
