"""Raw CSV export lines (one row per physical line) parsed with Spark built-ins.

Each file's header is line 1. Lines are split at commas outside double quotes;
a quoted field loses its enclosing quotes and '""' inside it becomes one quote.
Everything is a column expression, so parsing runs inside code-generated
stages and scales with the number of lines, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecast.config import EVENT_COLUMNS, NA_TOKENS, REQUIRED_COLUMNS
from sitecast.functions.text import normalize_column_name, null_na_tokens, strip_bom
from sitecast.sources.tables import materialize

# A field and the comma before it: quoted up to the closing quote, or anything without a comma.
# Possessive quantifiers never go back, so the time grows with the length of the line.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line (quotes still in place), trailing empty fields kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn '""' into '"'; unquoted fields stay as written."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(field: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Field text without enclosing quotes, or null when it is exactly an NA token."""
    return null_na_tokens(unquote(field), na_tokens)


def header_lines(lines: DataFrame) -> DataFrame:
    """(file_name, header_fields): line 1 of each file without a byte-order mark, split."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(strip_bom(F.col("line"))), unquote).alias("header_fields")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per header field: file_name, field_no, raw_name, column_name, is_required."""
    heads = header_lines(lines).select("file_name", F.posexplode("header_fields").alias("pos", "raw_name"))
    column_name = normalize_column_name(F.col("raw_name"))
    return heads.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        "raw_name",
        column_name.alias("column_name"),
        column_name.isin(list(REQUIRED_COLUMNS)).alias("is_required"),
    )


def scan_fields(lines: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """One row per field of every non-blank data line, with the header name at its position.

    The per-file header rows (one per file) are computed once and joined to the
    lines before exploding. Adaptive execution broadcasts them if they measure small,
    else it splits the join partition of a file that holds most lines. (file_name,
    line_no) identifies a line.
    """
    heads = materialize(header_lines(lines))
    joined = data_lines(lines).join(heads, "file_name", "left")
    exploded = joined.select(
        "file_name", "line_no", "header_fields", F.posexplode(split_fields(F.col("line"))).alias("pos", "raw")
    )
    return exploded.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.try_element_at(F.col("header_fields"), F.col("pos") + 1).alias("header"),
        field_value(F.col("raw"), na_tokens).alias("value"),
    )


def import_events(lines: DataFrame, na_tokens: tuple[str, ...] = NA_TOKENS) -> dict[str, DataFrame]:
    """Raw CSV lines -> raw event rows under canonical names, plus the rejects.

    Returns four frames:
      events: file_name, line_no and the five event columns of every kept data line;
      rejected_files: files whose header lacks a required column, with the reason;
      quarantined_lines: data lines with more fields than their header;
      lines: every data line of a valid file with its fields and line_status ('kept' or
        'too_many_fields'), from which the other two line views are filtered.
    """
    heads = header_lines(lines).select(
        "file_name", F.transform("header_fields", normalize_column_name).alias("names")
    )
    positions = {c: F.array_position(F.col("names"), F.lit(c)).cast("int") for c in EVENT_COLUMNS}
    heads = heads.select("file_name", F.size("names").alias("n_names"), *[p.alias(f"_pos_{c}") for c, p in positions.items()])
    missing = F.concat_ws(
        ", ", *[F.when(F.col(f"_pos_{c}") == 0, F.lit(c)) for c in REQUIRED_COLUMNS]
    )
    valid = F.col(f"_pos_{REQUIRED_COLUMNS[0]}") > 0
    for c in REQUIRED_COLUMNS[1:]:
        valid = valid & (F.col(f"_pos_{c}") > 0)
    heads = materialize(
        heads.withColumn("valid", valid).withColumn(
            "reason", F.when(~F.col("valid"), F.concat(F.lit("missing required column(s): "), missing))
        )
    )
    headerless = (
        lines.select("file_name")
        .distinct()
        .join(heads.select("file_name"), "file_name", "left_anti")
        .select("file_name", F.lit("no header line").alias("reason"))
    )
    rejected_files = heads.filter(~F.col("valid")).select("file_name", "reason").unionByName(headerless)

    parsed = data_lines(lines).join(heads.filter("valid"), "file_name").withColumn(
        "_fields", split_fields(F.col("line"))
    )
    values = []
    for c in EVENT_COLUMNS:
        pos = F.col(f"_pos_{c}")
        values.append(
            F.when(pos > 0, field_value(F.try_element_at(F.col("_fields"), pos), na_tokens)).alias(c)
        )
    # One pass labels every data line; kept and quarantined lines are two views of it.
    lines_out = parsed.select(
        "file_name",
        "line_no",
        F.when(F.size("_fields") > F.col("n_names"), F.lit("too_many_fields")).otherwise(F.lit("kept")).alias("line_status"),
        *values,
        "line",
        F.size("_fields").alias("fields"),
        F.col("n_names").alias("header_fields"),
    )
    events = lines_out.filter(F.col("line_status") == "kept").select("file_name", "line_no", *EVENT_COLUMNS)
    quarantined = lines_out.filter(F.col("line_status") != "kept").select(
        "file_name", "line_no", "line", "fields", "header_fields"
    )
    return {"events": events, "rejected_files": rejected_files, "quarantined_lines": quarantined, "lines": lines_out}
