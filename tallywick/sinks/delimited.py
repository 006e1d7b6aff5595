"""A delimited text format that round-trips values losslessly."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUOTE = '"'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class DelimitedFormat:
    """Headerless UTF-8 delimited text with RFC 4180 quoting where needed.

    Null is written as an empty field and the empty string as ``""``. Files are not splittable because
    quoted values may contain the row separator, so ``max_rows_per_file`` limits their size.
    """

    field_separator: str = ","
    row_separator: str = "\n"
    max_rows_per_file: int = 5_000_000

    def __post_init__(self) -> None:
        if len(self.row_separator) != 1 and self.row_separator != "\r\n":
            raise ValueError("the row separator must be a single character or CRLF")
        if not self.field_separator or set(self.row_separator) & set(
            self.field_separator
        ):
            raise ValueError(
                "the field separator must be non-empty and share no character with the row separator"
            )
        if QUOTE in self.field_separator + self.row_separator:
            raise ValueError("a separator cannot hold the quote character")

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` to a new directory at ``path``."""
        # Build lines manually: Spark's CSV writer converts an LF inside a value to the CRLF row
        # separator, and does not quote values containing part of a multi-character field separator.
        line = F.concat_ws(
            self.field_separator, *(self._field(name) for name in rows.columns)
        )
        writer = rows.select(line).write.option(
            "maxRecordsPerFile", self.max_rows_per_file
        )
        writer.text(path, lineSep=self.row_separator)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.csv(
            path,
            schema,
            sep=self.field_separator,
            lineSep=self.row_separator,
            escape=QUOTE,
            charToEscapeQuoteEscaping=QUOTE,
            multiLine=True,
            mode="FAILFAST",
            # Spark reads values matching nullValue as null even when quoted, so it must not be "".
            nullValue=uuid.uuid4().hex,
        )

    def _field(self, name: str) -> Column:
        text = F.col(name).cast("string")
        special_chars = (
            f"{self.field_separator}{self.row_separator}{QUOTE}\r\n{BYTE_ORDER_MARK}"
        )
        needs_quotes = text.rlike(
            r"\A\z|["
            + "".join(rf"\x{{{ord(character):x}}}" for character in special_chars)
            + "]"
        )
        quoted = F.concat(
            F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)
        )
        return F.coalesce(F.when(needs_quotes, quoted), text, F.lit(""))
