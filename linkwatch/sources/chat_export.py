"""Chat export files: a JSON object with a ``messages`` array.

The reader declares the schema (no inference pass) and explodes the array with
its position, so file order survives: ``(export_file, pos)`` orders messages the
way the export lists them. Each file is one JSON document, so one task reads one
file; exports are cut into files of a few thousand messages.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwatch import schemas


def _file_name() -> F.Column:
    """The export file's name as written: Spark gives it percent-encoded (a
    space reads '%20'); a literal '+' is protected so decoding keeps it."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _message(m: str) -> list[F.Column]:
    """The columns of ``chat_messages`` that the struct column ``m`` holds."""
    return [F.col(f"{m}.{f.name}").alias(f.name) for f in schemas.EXPORT_MESSAGE]


def read_chat_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read chat export JSON files into the flat ``chat_messages`` shape.

    A file that is not complete JSON stops the read with an error;
    ``read_export_files`` goes on with the others.
    """
    raw = (
        spark.read.schema(schemas.EXPORT_FILE)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(paths)
    )
    exploded = raw.select(
        _file_name().alias("export_file"),
        F.posexplode_outer("messages").alias("pos", "m"),
    ).where(F.col("m").isNotNull())
    return exploded.select("export_file", F.col("pos").cast("bigint").alias("pos"), *_message("m"))


def _name_of(path: str) -> str:
    """The name of the export that a file's url belongs to: its own, or that of its ``export_file=<name>`` folder."""
    folder, name = path.split("/")[-2:]
    return unquote(unquote(folder.removeprefix("export_file="))) if folder.startswith("export_file=") else unquote(name)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` with its messages: ``chat_messages`` columns and ``readable``.

    ``readable`` is false for a file that cannot be read as an export (cut off, not
    UTF-8, fields of another type); it has no messages. Every file also has a row
    with nothing but its name, the only one of a file without any text. Text behind
    a complete JSON value is ignored.
    Files may lie in folders named ``export_file=<name>``, which then name them.
    """
    options = {"multiLine": "true", "columnNameOfCorruptRecord": "damage"}
    schema = T.StructType([*schemas.EXPORT_FILE, T.StructField("damage", T.StringType()), T.StructField("export_file", T.StringType())])
    parsed = spark.read.schema(schema).options(**options).json(folder)
    name = F.coalesce("export_file", _file_name()).alias("export_file")
    readable = F.col("damage").isNull()
    rows = parsed.select(name, readable.alias("readable"), F.posexplode_outer(F.when(readable, F.col("messages"))).alias("pos", "m"))
    rows = rows.select("export_file", F.col("pos").cast("bigint").alias("pos"), *_message("m"), "readable")
    # The JSON reader gives no row at all for a file without any text, but lists it.
    names = spark.createDataFrame([(_name_of(path),) for path in parsed.inputFiles()], "export_file string")
    return rows.unionByName(names, allowMissingColumns=True)
