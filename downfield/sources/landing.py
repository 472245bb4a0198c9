"""Parse landed season CSV files that arrive as a table of text lines.

Input rows are `(file_name, line_no, line)`. A season file is named
`play_by_play_<year>.csv`; its line 1 is the header and every other line is
one play. Headers differ per file in order and content, so fields bind to
columns by header name, never by position.

Parsing is plain Spark SQL on each line: the quote state of a line comes
from removing quoted segments, and fields are cut with one regular
expression whose loops are possessive, so long quoted texts cost linear
time. The header of each file is parsed once and joined to its data lines;
the header table has one row per file and is written first, so that Spark can
send it to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downfield.schema import EXPECTED_HEADER_COLUMNS, LANDED_COLUMNS, LANDED_TYPES
from downfield.workspace import with_known_size

# Base name of a season file; group 1 is the year.
SEASON_FILE_PATTERN = r"(?:^|/)play_by_play_([0-9]+)\.csv$"

# One field after its leading comma: runs of unquoted characters and quoted
# segments. Lines are cut with a comma put in front, so every match consumes
# at least that comma.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
_QUOTED_SEGMENT = r'"[^"]*+"'

# Field texts read as missing values.
MISSING_VALUES = ("NA", "")


def season_of_file(file_col: str = "file_name") -> Column:
    """The year in a season file's name, or null for any other file."""
    year = F.regexp_extract(F.col(file_col), SEASON_FILE_PATTERN, 1)
    return F.when(year != "", year.try_cast("int"))


def is_season_file(file_col: str = "file_name") -> Column:
    return F.col(file_col).rlike(SEASON_FILE_PATTERN)


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def field_count(line: Column) -> Column:
    """Commas outside quotes plus one."""
    outside = F.regexp_replace(line, _QUOTED_SEGMENT, "")
    return F.size(F.split(outside, ",", -1))


def quote_open(line: Column) -> Column:
    """True when a double quote is still open at the end of the line."""
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (quotes % 2) == 1


def unquote(field: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = dtype.simpleString()
        return F.coalesce(value.try_cast(name), value.try_cast("double").try_cast(name))
    return value.try_cast(dtype.simpleString())


def _tagged(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "line", season_of_file().alias("_season"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per season file: its header names and year."""
    head = _tagged(lines).filter(F.col("_season").isNotNull() & (F.col("line_no") == 1))
    names = F.transform(split_fields(F.col("line")), unquote)
    return head.select("file_name", F.col("_season").alias("season"), names.alias("header"))


def _data_lines(lines: DataFrame) -> DataFrame:
    data = _tagged(lines).filter(F.col("_season").isNotNull() & (F.col("line_no") > 1))
    # One row per file, so that the lines need not be shuffled by file.
    heads = with_known_size(headers(lines).select("file_name", "header"), "headers")
    return data.join(heads, "file_name", "inner")


def _defect(line: Column, header: Column) -> Column:
    n = field_count(line)
    return (
        F.when(line == "", F.lit("empty line"))
        .when(quote_open(line), F.lit("unterminated quote"))
        .when(
            n != F.size(header),
            F.format_string("field count %d differs from header count %d", n, F.size(header)),
        )
    )


def parse_season_lines(lines: DataFrame) -> DataFrame:
    """Typed play rows, one per well-formed data line of a season file."""
    data = _data_lines(lines).withColumn("_defect", _defect(F.col("line"), F.col("header")))
    values = F.transform(
        split_fields(F.col("line")), lambda f: F.when(~unquote(f).isin(*MISSING_VALUES), unquote(f))
    )
    good = data.filter(F.col("_defect").isNull()).select("file_name", "line_no", "_season", "header", values.alias("_values"))
    out = []
    for name in LANDED_COLUMNS:
        if name == "source_file":
            out.append(F.col("file_name").alias(name))
        elif name == "line_no":
            out.append(F.col("line_no").cast("bigint").alias(name))
        elif name == "season":
            out.append(F.col("_season").alias(name))
        else:
            pos = F.array_position(F.col("header"), name).cast("int")
            value = F.when(pos > 0, F.try_element_at(F.col("_values"), pos))
            out.append(_typed(value, LANDED_TYPES[name]).alias(name))
    return good.select(*out)


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines of season files that cannot be parsed, with the defect."""
    data = _data_lines(lines).withColumn("reason", _defect(F.col("line"), F.col("header")))
    return data.filter(F.col("reason").isNotNull()).select(
        F.col("file_name").alias("source_file"), F.col("line_no").cast("bigint").alias("line_no"), "line", "reason"
    )


def skipped_files(lines: DataFrame) -> DataFrame:
    """Every landed file that yields no play rows, with why, in precedence order."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    parsed = parse_season_lines(lines).select(F.col("source_file").alias("file_name")).distinct()
    reason = (
        F.when(~F.col("file_name").endswith(".csv"), F.lit("not_csv"))
        .when(~is_season_file(), F.lit("no_season_in_name"))
        .otherwise(F.lit("no_data_rows"))
    )
    return (
        per_file.join(parsed, "file_name", "left_anti")
        .select("file_name", reason.alias("reason"), F.col("lines").cast("bigint").alias("lines"))
    )


def header_check(lines: DataFrame, expected=EXPECTED_HEADER_COLUMNS) -> DataFrame:
    """Per season file: expected columns its header lacks and unknown ones it adds."""
    exp = F.array(*[F.lit(c) for c in expected])
    known = F.array(*[F.lit(c) for c in (*expected, "season")])
    return headers(lines).select(
        "file_name",
        "season",
        F.array_sort(F.array_except(exp, F.col("header"))).alias("missing"),
        F.array_sort(F.array_except(F.col("header"), known)).alias("extra"),
        F.size("header").cast("int").alias("columns"),
    )
