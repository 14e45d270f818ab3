"""Saved prompt programs as files, one JSON document per program.

Layout of one file (the saved-program layout, with the program's own
identity and history alongside)::

    {"program_id": 3, "name": "...", "parent_id": 1,
     "created_at": "2026-09-14T08:00:00.123456Z",
     "retriever": {"k": 5},
     "response_generator": {
        "traces": [], "train": [],
        "demos": [{"question": "...", "response": "..."}],
        "signature": {"instructions": "...",
                      "fields": [{"prefix": "Context:", "description": "${context}"}, ...]},
        "lm": null},
     "metadata": {"dependency_versions": [{"package": "python", "version": "3.10"}]}}

Files are read with a declared schema, so empty lists stay empty lists and
list order is kept; both one-line and pretty-printed files are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

FIELD = StructType([StructField("prefix", StringType()),
                    StructField("description", StringType())])
DEMO = StructType([StructField("question", StringType()),
                   StructField("response", StringType())])
DEPENDENCY = StructType([StructField("package", StringType()),
                         StructField("version", StringType())])

SAVED_PROGRAM_SCHEMA = StructType([
    StructField("program_id", LongType()),
    StructField("name", StringType()),
    StructField("parent_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("retriever", StructType([StructField("k", IntegerType())])),
    StructField("response_generator", StructType([
        StructField("traces", ArrayType(StringType())),
        StructField("train", ArrayType(StringType())),
        StructField("demos", ArrayType(DEMO)),
        StructField("signature", StructType([
            StructField("instructions", StringType()),
            StructField("fields", ArrayType(FIELD)),
        ])),
        StructField("lm", StringType()),
    ])),
    StructField("metadata", StructType([
        StructField("dependency_versions", ArrayType(DEPENDENCY)),
    ])),
])

PROGRAM_COLUMNS = ["program_id", "name", "parent_id", "k", "instructions", "fields",
                   "demos", "created_at", "dependency_versions"]


def to_saved_layout(programs: DataFrame) -> DataFrame:
    """Nest program rows into the saved-program layout."""
    empty = F.array().cast("array<string>")
    return programs.select(
        "program_id", "name", "parent_id", "created_at",
        F.struct(F.col("k").alias("k")).alias("retriever"),
        F.struct(empty.alias("traces"), empty.alias("train"),
                 F.col("demos").alias("demos"),
                 F.struct(F.col("instructions").alias("instructions"),
                          F.col("fields").alias("fields")).alias("signature"),
                 F.lit(None).cast("string").alias("lm")).alias("response_generator"),
        F.struct(F.col("dependency_versions").alias("dependency_versions")).alias("metadata"))


def from_saved_layout(saved: DataFrame) -> DataFrame:
    """Flatten saved-program documents back into program rows."""
    return saved.select(
        "program_id", "name", "parent_id",
        F.col("retriever.k").alias("k"),
        F.col("response_generator.signature.instructions").alias("instructions"),
        F.col("response_generator.signature.fields").alias("fields"),
        F.col("response_generator.demos").alias("demos"),
        "created_at",
        F.col("metadata.dependency_versions").alias("dependency_versions"))


def write_programs(programs: DataFrame, path: str) -> None:
    """Write one saved-program file per program under ``path``."""
    (to_saved_layout(programs).write.mode("overwrite")
     .option("maxRecordsPerFile", 1)
     .option("timestampFormat", TS_FORMAT)
     .option("ignoreNullFields", "false")
     .json(path))


def read_programs(spark: SparkSession, path: str) -> DataFrame:
    """Read saved-program files (one document each) as program rows."""
    saved = (spark.read.schema(SAVED_PROGRAM_SCHEMA)
             .option("multiLine", "true")
             .option("timestampFormat", TS_FORMAT)
             .json(path))
    return from_saved_layout(saved)


#: a tuned program as its optimiser saves it: no identity, and versions as an object
PROGRAM_FILE_SCHEMA = StructType([
    SAVED_PROGRAM_SCHEMA["retriever"],
    StructField("response_generator", StructType([
        StructField("demos", ArrayType(DEMO)),
        StructField("signature", StructType([StructField("instructions", StringType()), StructField("fields", ArrayType(FIELD))])),
    ])),
    StructField("metadata", StructType([StructField("dependency_versions", MapType(StringType(), StringType()))])),
])


def load_program_files(spark: SparkSession, path: str) -> DataFrame:
    """Load programs as their optimiser saved them, one file each.

    ``program_id`` comes from the file name: the number before ``.json``, or for
    other names a hash of the name. Versions become a list of packages in
    alphabetical order. Further keys are ignored, missing ones read as null.
    """
    name = F.regexp_replace("_metadata.file_name", r"\.json$", "")
    versions = F.transform(F.array_sort(F.map_entries("metadata.dependency_versions")),
                           lambda e: F.struct(e["key"].alias("package"), e["value"].alias("version")))
    return spark.read.schema(PROGRAM_FILE_SCHEMA).option("multiLine", "true").json(path).select(
        F.coalesce(name.try_cast("long"), F.abs(F.xxhash64(name))).alias("program_id"),
        F.col("retriever.k").alias("k"), "response_generator.signature.instructions", "response_generator.signature.fields",
        "response_generator.demos", versions.alias("dependency_versions"))
