"""Running a function over every text of a table, in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Text is worked on in slices of about this many bytes, at least one row.
SLICE_BYTES = 4_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What Spark sets by itself.
SPARK_BATCH_BYTES = "67108864b"


def map_batches(frame: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with batches of about a slice, so that workers need little memory.

    A bound that the session has been given stays.
    """
    conf = frame.sparkSession.conf
    if conf.get(BATCH_BYTES) == SPARK_BATCH_BYTES:
        conf.set(BATCH_BYTES, f"{SLICE_BYTES}b")
    return frame.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], text: str, *fields: str) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column, or of the field inside it that ``fields`` lead to."""
    for batch in batches:
        start = size = 0
        column = batch[text]
        for field in fields:
            column = column.field(field)
        for i, n in enumerate(pc.binary_length(column).to_pylist()):
            size += n or 0
            if size > SLICE_BYTES and i > start:
                yield batch.slice(start, i - start)
                start, size = i, n or 0
        yield batch.slice(start)


def to_batch(rows: Iterable[tuple], schema: pa.Schema) -> list[pa.Array]:
    """Arrow columns from row tuples."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return [pa.array(column, kind) for column, kind in zip(columns, schema.types)]


def measure_texts(docs: DataFrame, measure: Callable[[list[str]], Iterable[tuple]], schema: str,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, then what ``measure`` returns for its whole text.

    ``measure`` gets a list of texts and gives one tuple for each. A null text
    is measured as the empty text. ``schema`` names the columns after the key.
    Other columns of ``docs`` are not read.
    """
    found = StructType.fromDDL(schema)
    out = StructType([StructField(key, docs.schema[key].dataType), *found])
    kinds = to_arrow_schema(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part["key"], *to_batch(measure(part["text"].to_pylist()), kinds)], [key, *kinds.names])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(rows, run, out)


def rewrite_texts(docs: DataFrame, rewrite: Callable[[list[str]], Iterable[str | None]],
                  text: str = "text") -> DataFrame:
    """The same columns with every text rewritten; a row whose new text is None goes.

    ``rewrite`` gets a list of texts, a null text as the empty one, and gives one
    result for each. Other columns pass through as they are. A null text that
    comes back empty stays null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            at, old = part.schema.get_field_index(text), part[text].to_pylist()
            new = list(rewrite([t or "" for t in old]))
            column = pa.array([None if o is None and not n else n for o, n in zip(old, new)], part[text].type)
            yield part.set_column(at, part.schema.field(at), column).filter(pa.array([n is not None for n in new]))

    return map_batches(docs, run, docs.schema)
