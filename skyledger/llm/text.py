"""Shared pieces of the corpus operators: word splitting, Arrow access to texts, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import checkpoint_root

# White space between words: the space and the five ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[ \t-\r]+"

# Byte table that lower-cases A-Z and turns every ASCII character other than a letter or digit
# into a space; bytes of non-ASCII characters stay.
PLAIN_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def split_words(text: Column) -> Column:
    """The words of a text between runs of ASCII white space; none for null or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def once(value: Column) -> Column:
    """``value``, computed in the step that names it.

    The optimiser copies a deterministic expression into every filter above it, here into
    functions that run per word or line. It leaves one alone that depends on the row's number.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column, one at a time; null gives no bytes."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def beside_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], used: tuple[str, ...]) -> DataFrame:
    """``step(docs)`` in the columns of ``docs``; only the ``used`` ones can change.

    The step sees the others as one column, so none of their names can clash with its own.
    """
    others = [c for c in docs.columns if c not in used]
    packed = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("_carried")] if others else []
    done = step(docs.select(*[c for c in docs.columns if c in used], *packed))
    return done.select(*[F.col("_carried")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def add_columns(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], fields: str, drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` without ``drop``, with new columns computed from each Arrow batch of its rows.

    ``make`` runs once in every task and returns the function of a batch; ``fields`` describes
    the new columns in order. Input columns with their names are replaced.
    """
    added = StructType.fromDDL(fields)
    keep = [k for k, name in enumerate(df.columns) if name not in {*added.names, *drop}]
    schema = StructType([df.schema.fields[k] for k in keep] + added.fields)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *compute(batch)], schema.names)

    return df.mapInArrow(mapped, schema)
