"""Words, storage and batches, shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.session import run_dir
from tallysheet.sources.sinks import write_version

# A word for SQL: anything but ASCII white space.  ``bytes.split()`` cuts UTF-8 text at the same places.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and turns the rest into spaces.
_PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters, without punctuation."""
    return text.translate(_PLAIN).split()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def word_count(text: str):
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    It is computed once however often it is used, and a lost executor costs
    nothing, since the files lie where every executor reads them.
    """
    return write_version(df, run_dir(df.sparkSession, job))
