"""The table service's record envelope: ``{"records": [{"id", "fields": {...}}]}``.

Reading explodes the records and flattens ``fields`` into columns; writing packs
rows back into the envelope as one JSON document per output file, for a service
that takes batches of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def envelope_schema(fields: T.StructType) -> T.StructType:
    record = T.StructType([T.StructField("id", T.LongType()), T.StructField("fields", fields)])
    return T.StructType([T.StructField("records", T.ArrayType(record))])


def read_records(spark: SparkSession, paths, fields: T.StructType) -> DataFrame:
    """Flat rows ``id, <fields...>`` from envelope JSON files.

    A file that is not complete JSON stops the read with an error: a table read
    in part would look as if its other rows had been deleted.
    """
    raw = spark.read.schema(envelope_schema(fields)).option("multiLine", True).option("mode", "FAILFAST").json(paths)
    return raw.select(F.explode("records").alias("r")).select("r.id", "r.fields.*")


def read_whole_table(spark: SparkSession, path: str, fields: T.StructType) -> DataFrame:
    """As ``read_records``, for files that replace a stored table: one without a record list, such as an empty file, is an error too."""
    raw = spark.read.schema(envelope_schema(fields)).option("multiLine", True).option("mode", "FAILFAST").json(path)
    files, lists = len(raw.inputFiles()), raw.where("records is not null").count()
    if not files or lists != files:
        raise ValueError(f"{path}: {files} files hold {lists} record lists")
    return read_records(spark, path, fields)


# Records per envelope when packing rows for the table service.
RECORDS_PER_ENVELOPE = 500


def to_records(rows: DataFrame, id_col: str | None = "id", batch: int = RECORDS_PER_ENVELOPE) -> DataFrame:
    """Envelopes of at most ``batch`` records, as a JSON string column ``payload``.

    Records are grouped by input partition and by their position inside it
    (``monotonically_increasing_id`` numbers rows consecutively within a
    partition, the partition in its upper bits), so no envelope and no task
    holds more than ``batch`` records. Rows without an id (new rows for an
    append) leave ``id`` out of the record.
    """
    if batch < 1:
        raise ValueError("batch must be at least 1")
    cols = [c for c in rows.columns if c != id_col]
    rec = F.struct(*([F.col(id_col).alias("id")] if id_col else []), F.struct(*cols).alias("fields"))
    pid = F.spark_partition_id().cast("bigint")
    index = F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    packed = rows.select(pid.alias("_p"), F.floor(index / F.lit(batch)).alias("_b"), rec.alias("r")).groupBy(
        "_p", "_b"
    ).agg(F.collect_list("r").alias("records"))
    return packed.select(F.to_json(F.struct("records")).alias("payload"))
