"""A table kept as numbered changes under one folder.

Every write is a folder of its own: ``v=00000001`` holds a whole table,
``v=00000002.rows`` rows added to it, and ``v=00000003.cells`` cells changed in it.
Reading takes the last whole table, the rows added since and the changed cells,
the latest change of a cell winning. So a job that changes a few rows writes only
those; once ``COMPACT_AFTER`` changes lie behind a whole table, the next one is
preceded by a whole table that takes them in.

A folder counts once Spark's ``_SUCCESS`` marker exists, so a write becomes visible
as a whole or not at all, and a restart starts again from the last complete one. A
new folder takes a number above every folder present, complete or not, so a
half-written one is never written into again. Nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_FOLDER = re.compile(r"v=(\d+)(?:\.(rows|cells))?$")
# Changes of cells that are merged on reading before the table is written anew.
COMPACT_AFTER = 20


class TableStore:
    """``key`` names the column that cell changes refer to; it is unique in the table."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _folders(self) -> list[tuple[int, str, bool]]:
        """(number, kind, complete) of every folder present, ascending; the kind of a whole table is ''."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            found = _FOLDER.match(st.getPath().getName())
            if found:
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(found[1]), found[2] or "", bool(done)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Numbers of the complete writes, ascending."""
        return [v for v, _, done in self._folders() if done]

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int, kind: str = "") -> str:
        return f"{self.root}/v={version:08d}{'.' if kind else ''}{kind}"

    def _since_whole(self, version: int | None = None) -> list[tuple[int, str]]:
        """The last whole table up to ``version`` and the writes behind it."""
        done = [(v, kind) for v, kind, ok in self._folders() if ok and (version is None or v <= version)]
        whole = max((i for i, (_, kind) in enumerate(done) if not kind), default=0)
        return done[whole:]

    def read(self, version: int | None = None) -> DataFrame:
        """The table after the latest write, or after that of number ``version``."""
        parts = self._since_whole(version)
        rows = [self.path(v, kind) for v, kind in parts if kind != "cells"]
        if not rows:
            return self.spark.createDataFrame([], self.schema)
        table = self.spark.read.schema(self.schema).parquet(*rows)
        changed = [self.path(v, kind) for v, kind in parts if kind == "cells"]
        return self._merged(table, changed) if changed else table

    def added_since(self, version: int) -> DataFrame:
        """The rows appended after the write of number ``version``, as they were then."""
        added = [self.path(v, kind) for v, kind, done in self._folders() if done and v > version and kind == "rows"]
        return self.spark.read.schema(self.schema).parquet(*added) if added else self.spark.createDataFrame([], self.schema)

    def _merged(self, table: DataFrame, changed: list[str]) -> DataFrame:
        """``table`` with the latest value of each changed cell: one join by key, which keeps every row once."""
        cells = [f.name for f in self.schema.fields if f.name != self.key]
        schema = StructType([*self.schema.fields]).add("_set", ArrayType(StringType())).add("_version", "long")
        log = self.spark.read.schema(schema).parquet(*changed)
        last = log.groupBy(self.key).agg(*(
            F.max_by(F.struct(c), F.when(F.array_contains("_set", c), F.col("_version"))).alias(f"_new_{c}") for c in cells
        ))
        new = {c: F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.{c}")).otherwise(F.col(c)).alias(c) for c in cells}
        return table.join(last, self.key, "left").select(*(new.get(f.name, F.col(f.name)) for f in self.schema.fields))

    def _next(self) -> int:
        return max((v for v, _, _ in self._folders()), default=0) + 1

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the whole table and return its number."""
        v = self._next()
        df.select(*self.schema.names).write.mode("errorifexists").parquet(self.path(v))
        return v

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df``, all at once."""
        v = self._next()
        df.select(*self.schema.names).write.mode("errorifexists").parquet(self.path(v, "rows"))
        return v

    def update(self, changes: DataFrame, nulls: bool = False) -> int:
        """Change the given cells of the rows that ``changes`` names by key, each row once.

        A null leaves a cell as it is, or with ``nulls`` makes it null. Columns that
        ``changes`` lacks stay as they are, and so does the table for unknown keys.
        """
        if sum(kind == "cells" for _, kind in self._since_whole()) >= COMPACT_AFTER:
            self.write(self.read())
        v = self._next()
        cells = [c for c in changes.columns if c != self.key]
        named = F.filter(F.array(*(F.when(F.lit(nulls) | F.col(c).isNotNull(), F.lit(c)) for c in cells)), lambda c: c.isNotNull())
        changes.select(self.key, *cells, named.alias("_set"), F.lit(v).cast("long").alias("_version")).write.mode(
            "errorifexists").parquet(self.path(v, "cells"))
        return v


def seeded_store(spark: SparkSession, root: str, schema: StructType, seed: DataFrame, key: str = "id") -> TableStore:
    """A store at ``root``; when it holds no version yet, ``seed`` becomes version 1."""
    store = TableStore(spark, root, schema, key)
    if store.latest() is None:
        store.write(seed)
    return store


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The first complete ``attempt=...`` folder under ``root``, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = sorted(
        st.getPath().toString() for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return done[0] if done else None


def write_once(df: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Write ``df`` under ``root`` unless a complete copy is already there; read it back.

    Each try writes its own ``attempt=<id>`` folder, so a try that died half-way
    is left as it is (and ignored) rather than deleted or written into; the first
    complete attempt is the one every later reader sees.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, root)
    if done is None:
        done = f"{root.rstrip('/')}/attempt=t{uuid.uuid4().hex}"
        df.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(done)
    return spark.read.schema(schema).parquet(done)
