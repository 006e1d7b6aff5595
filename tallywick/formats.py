"""File formats for partitioned output, all read and written with Spark's built-in data sources."""

from __future__ import annotations

import json
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.functions.columns import ColumnOrName, column
from tallywick.session import settings

# Spark ships this class in its core, but registers the short name "avro" only with an extra package.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro schema for timed counts. All fields are non-nullable, and time is in epoch seconds.
TIMED_COUNT_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "TimedCount",
        "fields": [
            {"name": "word", "type": "string"},
            {"name": "count", "type": "int"},
            {"name": "time", "type": "long"},
            {"name": "dt", "type": "string"},
        ],
    }
)

# Supported compression levels by codec.
AVRO_CODECS = {
    "uncompressed": range(0),
    "deflate": range(1, 10),
    "snappy": range(0),
    "bzip2": range(0),
    "xz": range(1, 10),
    "zstandard": range(1, 23),
}
DEFAULT_BLOCK_BYTES = 64_000
BLOCK_BYTES_RANGE = range(32, 2**30 + 1)

# Spark reads compression levels only from the session config, so each codec with levels needs a write lock.
_LEVEL_LOCKS = {codec: Lock() for codec, levels in AVRO_CODECS.items() if levels}


class FileFormat(Protocol):
    """Interface for the formats used by file sinks."""

    suffix: ClassVar[str]

    def columns(self, df: DataFrame) -> list[Column]:
        """Return the columns to write. Raise ValueError if ``df`` is incompatible with the format."""

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write to ``path`` in this format using ``writer``."""

    def load(
        self, spark: SparkSession, paths: str | list[str], **options: object
    ) -> DataFrame:
        """Read files in this format."""


@dataclass(frozen=True)
class TextFormat:
    """UTF-8 text files with one LF-terminated ``line`` per record."""

    line: ColumnOrName = "rendered"
    suffix: ClassVar[str] = ".txt"

    def columns(self, df: DataFrame) -> list[Column]:
        return [column(self.line).cast("string").alias("rendered")]

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        writer.text(path, lineSep="\n")

    def load(
        self, spark: SparkSession, paths: str | list[str], **options: object
    ) -> DataFrame:
        return (
            spark.read.schema("rendered string")
            .options(**options)
            .text(paths, lineSep="\n")
        )


@dataclass(frozen=True)
class ParquetFormat:
    """Parquet files with the columns in ``schema``."""

    schema: StructType
    suffix: ClassVar[str] = ".parquet"

    def columns(self, df: DataFrame) -> list[Column]:
        return [F.col(name) for name in self.schema.names]

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def load(
        self, spark: SparkSession, paths: str | list[str], **options: object
    ) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .options(**options)
            .load(paths, format="parquet")
        )


@dataclass(frozen=True)
class AvroFormat:
    """Avro container files. If no JSON ``schema`` is given, it is inferred from the columns.

    ``block_bytes`` controls the granularity of input splits. Settings are validated on construction,
    before anything is written.
    """

    schema: str | None = None
    codec: str = "uncompressed"
    level: int | None = None
    block_bytes: int = DEFAULT_BLOCK_BYTES
    suffix: ClassVar[str] = ".avro"

    def __post_init__(self) -> None:
        if self.codec not in AVRO_CODECS:
            raise ValueError(
                f"unknown Avro codec {self.codec!r}; choose one of {', '.join(AVRO_CODECS)}"
            )
        if self.level is not None and self.level not in AVRO_CODECS[self.codec]:
            raise ValueError(f"the codec {self.codec} has no level {self.level}")
        if self.block_bytes not in BLOCK_BYTES_RANGE:
            raise ValueError(
                f"an Avro block must have between 32 bytes and 1 GiB, not {self.block_bytes}"
            )

    @property
    def required_fields(self) -> list[str]:
        """The names of the schema's non-nullable fields."""
        fields = [] if self.schema is None else json.loads(self.schema)["fields"]
        return [
            field["name"]
            for field in fields
            if not (isinstance(field["type"], list) and "null" in field["type"])
        ]

    def check(self, df: DataFrame) -> None:
        """Raise ValueError unless ``df`` has a column matching the name and type of each schema field."""
        actual_types = dict(df.dtypes)
        for name, expected_type in self._fields(df):
            if expected_type != actual_types.get(name):
                raise ValueError(
                    f"the Avro field {name} needs a {expected_type} column, but found {actual_types.get(name)}"
                )

    def columns(self, df: DataFrame) -> list[Column]:
        self.check(df)
        return [F.col(name) for name, _ in self._fields(df)]

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        options = {
            **self._schema_option(),
            "compression": self.codec,
            "avro.mapred.sync.interval": self.block_bytes,
        }
        level_conf = (
            {}
            if self.level is None
            else {f"spark.sql.avro.{self.codec}.level": str(self.level)}
        )
        with _LEVEL_LOCKS.get(self.codec, nullcontext()), settings(spark, level_conf):
            writer.options(**options).save(path, format=AVRO_SOURCE)

    def load(
        self, spark: SparkSession, paths: str | list[str], **options: object
    ) -> DataFrame:
        return spark.read.options(**self._schema_option(), **options).load(
            paths, format=AVRO_SOURCE
        )

    def _fields(self, df: DataFrame) -> list[tuple[str, str]]:
        # Reading an empty path list converts the Avro schema to Spark types using only the public API.
        return (
            df.dtypes if self.schema is None else self.load(df.sparkSession, []).dtypes
        )

    def _schema_option(self) -> dict[str, str]:
        return {} if self.schema is None else {"avroSchema": self.schema}


TIMED_COUNT_FORMAT = AvroFormat(TIMED_COUNT_SCHEMA)
