"""Validate and parse CSV text stored as one row per line (see `schemas.LINES`).

Fields are mapped to columns by position. An explicit schema can't detect swapped or missing
columns, so each file's header is validated first, and files that fail are skipped.
`parse_lines_by_name` is the lenient alternative, which parses every file using its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmarts.functions.text import folded
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import INT, STRING, schema_of

# Quotes inside a quoted field are escaped by doubling, and malformed fields become null.
CSV_DIALECT = {"escape": '"', "mode": "PERMISSIVE"}

_IS_NON_BLANK_LINE = r"btrim(line_text, ' \t') <> ''"
_IS_DATA_LINE = f"line_no <> 1 AND {_IS_NON_BLANK_LINE}"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"(?=,|\z)'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}|[^,]*+)"
# Spark's CSV parser raises an error on a line with more fields than this.
_PARSER_MAX_FIELDS = 20_480


def validate_headers(headers: DataFrame, schema: StructType) -> DataFrame:
    """Validate each `header`, replacing it with `status`, `missing_columns` and `header_fields`.

    The status is 'missing_columns', 'wrong_order' or 'ok'. Names are compared ignoring quotes,
    surrounding spaces and case. Extra trailing columns are allowed.
    """
    required = F.lit(schema.names)
    names = _parse_header_names()
    missing = F.array_except(required, names)
    status = (
        F.when(F.size(missing) > 0, "missing_columns")
        .when(F.slice(names, 1, len(schema)) != required, "wrong_order")
        .otherwise("ok")
    )
    return headers.withColumns(
        {
            "status": status,
            "missing_columns": F.array_join(missing, ","),
            "header_fields": F.size(names),
        }
    ).drop("header")


def check_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file with the `validate_headers` columns and a `data_lines` count."""
    line_counts = lines.groupBy("source_file").agg(
        F.expr(f"count_if({_IS_DATA_LINE}) AS data_lines")
    )
    return validate_headers(
        line_counts.join(_select_header_lines(lines), "source_file", "left"), schema
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines of all files with a valid header into `schema` plus `source_file`.

    No line is rejected: extra fields are ignored, and missing, empty or malformed ones are null.
    """
    parsed = _filter_accepted_lines(lines, schema).withColumn(
        "record", _parse_csv_line(schema)
    )
    return parsed.select("record.*", "source_file")


def infer_file_layouts(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's `validate_headers` result and its required column positions (`places`).

    Positions are 1-based, with 0 for a missing column. The first line is a header only if one of
    its names is "uid"; otherwise the status is 'no_header', and no column is reported as missing.
    """
    names = _parse_header_names()
    positions = F.array(
        *[F.array_position(names, name).cast("int") for name in schema.names]
    )
    headers = _select_header_lines(lines).withColumns(
        {"places": positions, "has_header": F.array_contains(names, "uid")}
    )
    return validate_headers(headers, schema).selectExpr(
        "source_file",
        "if(has_header, status, 'no_header') AS status",
        "if(has_header, missing_columns, '') AS missing_columns",
        "places",
    )


def parse_lines_by_name(
    lines: DataFrame, layouts: DataFrame, schema: StructType
) -> DataFrame:
    """Parse every file like `parse_lines`, given stored or checkpointed `infer_file_layouts` rows.

    Each column is read from the first field with a matching header name, or is null if there is
    none. Files without a header are parsed by position, starting at the first line.
    """
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    in_schema_order = F.expr("status IN ('ok', 'no_header')")
    reordered = F.expr(
        "array_join(transform(places, place -> get(fields, place - 1)), ',', '')"
    )
    aligned = (
        lookup_join(lines.filter(_IS_NON_BLANK_LINE), layouts, ["source_file"], "inner")
        .filter("line_no > 1 OR status = 'no_header'")
        .select(
            "*", F.explode(F.array(F.when(~in_schema_order, fields))).alias("fields")
        )
        .withColumn(
            "line_text",
            F.when(in_schema_order, F.col("line_text")).otherwise(reordered),
        )
    )
    return aligned.withColumn("record", _parse_csv_line(schema)).select(
        "record.*", "source_file"
    )


def damaged_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines where `parse_lines` silently loses data, with `field_count` and `reason`.

    The reason is 'too_few_fields' or 'too_many_fields' relative to the file's header, or else
    'bad_integer' for a non-empty integer field that parses as null.
    """
    unquoted = F.regexp_replace("line_text", rf"(?<![^,]){_QUOTED_FIELD_PATTERN}", "")
    delimited_text = F.when(F.contains("line_text", F.lit('"')), unquoted).otherwise(
        F.col("line_text")
    )
    has_bad_integer = " OR ".join(
        f"(as_text.{field.name} IS NOT NULL AND as_declared.{field.name} IS NULL)"
        for field in schema
        if field.dataType == INT
    )
    reason = f"""CASE WHEN field_count < header_fields THEN 'too_few_fields'
                      WHEN field_count > header_fields THEN 'too_many_fields'
                      WHEN {has_bad_integer or "false"} THEN 'bad_integer' END"""
    parsed = _filter_accepted_lines(lines, schema).withColumns(
        {
            "field_count": F.size(F.split(delimited_text, ",")),
            "as_text": _parse_csv_line(
                schema_of(**dict.fromkeys(schema.names, STRING))
            ),
            "as_declared": _parse_csv_line(schema),
        }
    )
    # A filter would be pushed below the projection and parse the line again for every field.
    return parsed.selectExpr(
        "source_file",
        "line_no",
        "line_text",
        "field_count",
        f"explode(array_compact(array({reason}))) AS reason",
    )


def _parse_header_names() -> Column:
    return F.transform(
        F.expr("""split(replace(nvl(header, ''), '"', ''), ',')"""), folded
    )


def _select_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").selectExpr("source_file", "line_text AS header")


def _filter_accepted_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    valid_headers = validate_headers(_select_header_lines(lines), schema).filter(
        "status = 'ok'"
    )
    accepted_files = checkpoint_dataframe(
        valid_headers.select("source_file", "header_fields")
    )
    return lookup_join(
        lines.filter(_IS_DATA_LINE), accepted_files, ["source_file"], "inner"
    )


def _parse_csv_line(schema: StructType) -> Column:
    # Truncate extra fields first if the line is long enough to exceed the parser's field limit.
    declared_fields = F.regexp_extract(
        "line_text", f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(schema)}}}", 0
    )
    is_too_long = F.octet_length("line_text") >= _PARSER_MAX_FIELDS
    text = F.when(is_too_long, declared_fields).otherwise(F.col("line_text"))
    return F.from_csv(text, schema.simpleString(), CSV_DIALECT)
