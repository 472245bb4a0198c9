"""Jobs from landed season files to cleaned and combined season tables.

Landed files arrive as a table of text lines. They are parsed by header
name, cleaned, written once per season (a rewrite replaces only that
season) and combined for the modelled seasons.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


from downfield.config import (
    COMBINED_FIRST_SEASON,
    COMBINED_LAST_SEASON,
    INGEST_FIRST_SEASON,
    INGEST_LAST_SEASON,
)
from downfield.operators import cleaning
from downfield.schema import LANDED_COLUMNS, LANDED_FIELDS, LANDED_SCHEMA
from downfield.sources import landing, tables
from downfield.sources.season_store import SeasonStore, ingest_new_seasons as ingest
from downfield.workspace import new_run_dir


def land_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_season_lines(tables.feed_lines(spark, data_dir))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantine(tables.feed_lines(spark, data_dir))


def skipped_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.skipped_files(tables.feed_lines(spark, data_dir))


def season_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_check(tables.feed_lines(spark, data_dir))


def clean_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(land_season_files(spark, data_dir))


def write_cleaned_seasons(parsed: DataFrame, store: SeasonStore) -> None:
    """Write one cleaned output per season; all seasons in `parsed` are replaced, others stay."""
    # One row per season reaches this process.
    found = [r["season"] for r in parsed.select("season").distinct().collect()]
    store.replace_seasons(cleaning.clean(parsed), found)


def clean_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    store = SeasonStore(spark, new_run_dir(spark, "cleaned-seasons"))
    write_cleaned_seasons(land_season_files(spark, data_dir), store)
    return store.read()


def combine_cleaned(store: SeasonStore, out_path: str, first=COMBINED_FIRST_SEASON, last=COMBINED_LAST_SEASON) -> DataFrame:
    """Union the cleaned seasons `first`..`last` into one Parquet table; other seasons are not read."""
    store.read(first, last).write.parquet(out_path)
    return store.spark.read.schema(LANDED_SCHEMA).parquet(out_path)


def write_combined_csv(df: DataFrame, path: str) -> None:
    """The combined table as headed CSV parts, quotes doubled inside quoted text."""
    df.write.option("header", True).option("escape", '"').option("nullValue", "NA").csv(path)


def combine_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "combined-seasons")
    store = SeasonStore(spark, os.path.join(run, "cleaned"))
    write_cleaned_seasons(land_season_files(spark, data_dir), store)
    return combine_cleaned(store, os.path.join(run, "combined"))


def ingest_new_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run of the season loader into an empty season table; a store opened again continues where it stopped."""
    store = SeasonStore(spark, new_run_dir(spark, "season-table"))
    return ingest(store, land_season_files(spark, data_dir), INGEST_FIRST_SEASON, INGEST_LAST_SEASON)


# --- reference SQL -----------------------------------------------------------

_FIELD_SQL = "regexp_extract_all(',' || {0}, ',((?:[^,\"]+|\"[^\"]*\")*)', 1)"
_UNQUOTE_SQL = (
    "CASE WHEN length({0}) >= 2 AND starts_with({0}, '\"') AND ends_with({0}, '\"') "
    "THEN replace({0}[2:-2], '\"\"', '\"') ELSE {0} END"
)


def _typed_sql(value: str, dtype: str) -> str:
    if dtype == "string":
        return value
    if dtype in ("int", "bigint"):
        sqlt = "INTEGER" if dtype == "int" else "BIGINT"
        return f"COALESCE(TRY_CAST({value} AS {sqlt}), CAST(TRUNC(TRY_CAST({value} AS DOUBLE)) AS {sqlt}))"
    return f"TRY_CAST({value} AS DOUBLE)"


def _landed_select_sql() -> str:
    cols = []
    for name, dtype in LANDED_FIELDS:
        if name == "source_file":
            cols.append("file_name AS source_file")
        elif name == "line_no":
            cols.append("CAST(line_no AS BIGINT) AS line_no")
        elif name == "season":
            cols.append("season")
        else:
            raw = _UNQUOTE_SQL.format(f"fields[list_position(header, '{name}')]")
            value = f"(CASE WHEN list_position(header, '{name}') > 0 AND {raw} NOT IN ('NA', '') THEN {raw} END)"
            cols.append(f"{_typed_sql(value, dtype.simpleString())} AS {name}")
    return ",\n  ".join(cols)


PARSED_LINES_SQL = f"""
tagged AS (
  SELECT file_name, line_no, line,
         TRY_CAST(NULLIF(regexp_extract(file_name, '(?:^|/)play_by_play_([0-9]+)\\.csv$', 1), '') AS INTEGER) AS season
  FROM feed_lines
),
heads AS (
  SELECT file_name, list_transform({_FIELD_SQL.format('line')}, lambda f: {_UNQUOTE_SQL.format('f')}) AS header
  FROM tagged WHERE season IS NOT NULL AND line_no = 1
),
data_lines AS (
  SELECT t.*, h.header, {_FIELD_SQL.format('t.line')} AS fields,
         CASE WHEN t.line = '' THEN 'empty line'
              WHEN (length(t.line) - length(replace(t.line, '"', ''))) % 2 = 1 THEN 'unterminated quote'
              WHEN len(string_split(regexp_replace(t.line, '"[^"]*"', '', 'g'), ',')) <> len(h.header)
              THEN format('field count {{:d}} differs from header count {{:d}}',
                          len(string_split(regexp_replace(t.line, '"[^"]*"', '', 'g'), ',')), len(h.header))
         END AS defect
  FROM tagged t JOIN heads h ON t.file_name = h.file_name
  WHERE t.season IS NOT NULL AND t.line_no > 1
),
landed AS (
  SELECT
  {_landed_select_sql()}
  FROM data_lines WHERE defect IS NULL
)"""

LAND_SEASON_FILES_SQL = "WITH" + PARSED_LINES_SQL + "\nSELECT * FROM landed"

QUARANTINE_FEED_LINES_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + "\nSELECT file_name AS source_file, CAST(line_no AS BIGINT) AS line_no, line, defect AS reason"
    + " FROM data_lines WHERE defect IS NOT NULL"
)

SKIPPED_LANDING_FILES_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + """
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN NOT regexp_matches(file_name, '(?:^|/)play_by_play_([0-9]+)\\.csv$') THEN 'no_season_in_name'
            ELSE 'no_data_rows' END AS reason,
       COUNT(*) AS lines
FROM feed_lines
WHERE file_name NOT IN (SELECT source_file FROM landed)
GROUP BY file_name
"""
)

_EXPECTED_LIST_SQL = "[" + ", ".join(
    f"'{c}'" for c in (n for n, _ in LANDED_FIELDS if n not in ("source_file", "line_no", "season", "wp"))
) + "]"

SEASON_FILE_HEADERS_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + f"""
SELECT h.file_name, t.season,
       list_sort(list_filter({_EXPECTED_LIST_SQL}, lambda c: NOT list_contains(h.header, c))) AS missing,
       list_sort(list_distinct(list_filter(h.header,
           lambda c: NOT list_contains(list_append({_EXPECTED_LIST_SQL}, 'season'), c)))) AS extra,
       CAST(len(h.header) AS INTEGER) AS columns
FROM heads h JOIN tagged t ON h.file_name = t.file_name AND t.line_no = 1
"""
)

_CLEAN_RULE_SQL = "play_type IN ('pass', 'run', 'punt', 'field_goal') AND two_point_attempt IS DISTINCT FROM 1"

CLEAN_SEASON_SUMMARY_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + """
SELECT season, COUNT(*) AS parsed,
       COUNT(*) FILTER (WHERE play_type IS NULL) AS no_type,
       COUNT(*) FILTER (WHERE play_type IS NOT NULL AND play_type NOT IN ('pass', 'run', 'punt', 'field_goal')) AS other_type,
       COUNT(*) FILTER (WHERE play_type IN ('pass', 'run', 'punt', 'field_goal') AND two_point_attempt = 1) AS two_point,
       COUNT(*) FILTER (WHERE """
    + _CLEAN_RULE_SQL
    + """) AS kept
FROM landed GROUP BY season
"""
)

CLEAN_SEASON_FILES_SQL = "WITH" + PARSED_LINES_SQL + f"\nSELECT * FROM landed WHERE {_CLEAN_RULE_SQL}"

COMBINE_SEASONS_SQL = (
    "WITH" + PARSED_LINES_SQL + f"\nSELECT * FROM landed WHERE {_CLEAN_RULE_SQL} AND season BETWEEN 2020 AND 2024"
)

INGEST_NEW_SEASONS_SQL = (
    "WITH"
    + PARSED_LINES_SQL
    + """,
years AS (SELECT CAST(range AS INTEGER) AS season FROM range(2016, 2025)),
counts AS (SELECT season, COUNT(*) AS n FROM landed GROUP BY season)
SELECT y.season, CASE WHEN c.n > 0 THEN 'loaded' ELSE 'unavailable' END AS status,
       COALESCE(c.n, 0) AS rows
FROM years y LEFT JOIN counts c ON y.season = c.season
"""
)

