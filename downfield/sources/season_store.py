"""The loaded-seasons table and the incremental season loader.

Each season is switched on its own, so a season counts as held only once its
write ended. A run stopped before leaves that season absent; the next run
loads it and skips the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.schema import LANDED_SCHEMA
from downfield.sources.stored_tables import StoredTables


class SeasonStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = StoredTables(spark, root, {"seasons": LANDED_SCHEMA})

    def held(self) -> list[int]:
        return sorted(int(part) for part in self.tables.state().folders.get("seasons", {}))

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """All seasons, or those from `first` to `last`; the others' files are not read."""
        if first is None:
            return self.tables.read("seasons")
        return self.tables.read("seasons", parts=[str(season) for season in range(first, last + 1)])

    def append_seasons(self, rows: DataFrame) -> dict[int, int]:
        """Write the seasons in `rows` in one job and add them one by one; return the rows of each."""
        written = self.tables.write("seasons", rows, by="season")
        for season in sorted(written):
            state = self.tables.state()
            self.tables.switch(state, {"seasons": state.folders.get("seasons", {}) | {season: written[season]}})
        return {int(season): self.tables.read("seasons", parts=[season]).count() for season in written}

    def replace_seasons(self, rows: DataFrame, seasons: list[int]) -> None:
        """Put `rows` in the place of these seasons; one without rows is empty afterwards. Others stay."""
        state = self.tables.state()
        gone = {str(season) for season in seasons}
        kept = {part: paths for part, paths in state.folders.get("seasons", {}).items() if part not in gone}
        self.tables.switch(state, {"seasons": kept | self.tables.write("seasons", rows, by="season")})


def ingest_new_seasons(store: SeasonStore, parsed: DataFrame, start: int, end: int) -> DataFrame:
    """Load the absent seasons of `start`..`end`, skip held ones, report the rest.

    Returns one row per year: status `loaded`, `skipped` or `unavailable`, and
    the rows written for it.
    """
    held = set(store.held())
    wanted = [year for year in range(start, end + 1) if year not in held]
    written = store.append_seasons(parsed.filter(F.col("season").isin(wanted))) if wanted else {}
    status = lambda year: "skipped" if year in held else "loaded" if year in written else "unavailable"
    rows = [(year, status(year), written.get(year, 0)) for year in range(start, end + 1)]
    return store.spark.createDataFrame(rows, "season int, status string, rows bigint")
