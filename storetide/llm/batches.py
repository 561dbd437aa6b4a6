"""Helpers for processing Arrow batches of text within a task, in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 * 2**20

# Maximum number of input and output rows that ``map_rows`` buffers as Python objects.
_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_ROWS = 4096


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``texts``, which must be a non-null binary column."""

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_slices(batch, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, return_type)(texts)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``slice_bytes`` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply the generator ``func`` to the rows of each partition, transferring input and output as Arrow batches."""
    schema = DataType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _INPUT_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _INPUT_BATCH_ROWS)
        )
        output_rows = func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        while batch_rows := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    cast_options = pc.CastOptions(pa.string(), allow_invalid_utf8=True)
    tokens = pc.ascii_split_whitespace(texts.cast(options=cast_options))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.dictionary_encode().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
