"""Byte-level text helpers and the Arrow plumbing that the Python operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lower-cased runs of letters, digits and non-ASCII bytes are words; every other byte separates.
WORD_BYTES = bytes(
    b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)
).lower()

# Rows of one Arrow batch are worked on in slices of about this many bytes of text.
SLICE_BYTES = 16 << 20


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def packed(table: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``table`` beside ``row``, a struct of its whole row.

    An operator can then add columns of its own, whatever the names in the
    table are, and give the row back with ``row.*``.
    """
    return table.select(F.struct("*").alias("row"), *columns)


def plain_words(text: bytes) -> list[bytes]:
    """Words of ``text`` without punctuation, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the Python copies of its texts stay bounded, however long they are."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.column(text).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_texts(
    docs: DataFrame,
    text: str,
    compute: Callable[[list[bytes]], dict[str, object]],
    schema: str,
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed in Python from column ``text`` of every row.

    ``compute`` gets UTF-8 texts and returns one sequence per column of
    ``schema``. A new column replaces an old one of the same name (compared
    without case, as Spark resolves names). The other columns pass through
    unchanged; ``keep_text=False`` leaves out ``text`` itself, which saves
    sending every text back from Python.
    """
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep_text or f.name != text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                new = compute(byte_texts(batch.column(text)))
                columns = [batch.column(f.name) for f in kept]
                columns += [pa.array(new[f.name], type=ARROW[f.dataType.typeName()]) for f in added]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *added]])

    return docs.mapInArrow(run, T.StructType([*kept, *added]))


ARROW = {
    "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
}
