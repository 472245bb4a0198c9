"""Tables below one folder that change together.

Rows are plain Parquet folders. A change writes its rows to new folders first.
Then it writes one row that names the folders of every table, and that row is
the switch: a reader sees all of a change or nothing of it, however many
tables it touches, and a job stopped before leaves everything as it was. No
folder is ever overwritten, so tables may be read while they are replaced.

A table may be split by a column. Each of its parts is then replaced on its
own, and the others keep their folders.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_PART = "none"


@dataclass(frozen=True)
class State:
    """The folders of each part of each table; a table that is not split has one part."""

    number: int = 0
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)


class StoredTables:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root, schemas

    def state(self) -> State:
        """What the newest switch says; nothing is stored before the first one."""
        try:
            found = self.spark.read.schema("folders map<string, map<string, array<string>>>, number bigint").parquet(os.path.join(self.root, "switch"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return State()
        newest = found.orderBy(F.desc("number")).first()
        return State(newest["number"], newest["folders"]) if newest else State()

    def read(self, name: str, state: State | None = None, parts: list[str] | None = None) -> DataFrame:
        """A table as it is now, or in an earlier state; only some parts if given."""
        folders = (state or self.state()).folders.get(name, {})
        paths = [path for part, some in sorted(folders.items()) for path in some if parts is None or part in parts]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[name])

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> dict[str, list[str]]:
        """Write rows to new folders, one for each value of `by`; no reader sees them before a switch names them."""
        path = os.path.join(self.root, name, uuid.uuid4().hex)
        rows = rows.select(*self.schemas[name].fieldNames())
        if by is None:
            rows.write.parquet(path)
            return {"": [path]}
        rows.withColumn("_part", F.coalesce(F.col(by).cast("string"), F.lit(NO_PART))).write.partitionBy("_part").parquet(path)
        # One row for each part; the files' contents are not read.
        parts = self.spark.read.schema("_part string").parquet(path).distinct().collect()
        return {r["_part"]: [os.path.join(path, f"_part={r['_part']}")] for r in parts}

    def switch(self, before: State, folders: dict[str, dict[str, list[str]]]) -> State:
        """Make these the folders of all tables. Fails if another change was made since `before` was read."""
        after = State(before.number + 1, {name: parts for name, parts in folders.items() if parts})
        row = self.spark.createDataFrame([(after.folders,)], "folders map<string, map<string, array<string>>>")
        row.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.root, "switch", f"number={after.number}"))
        return after
