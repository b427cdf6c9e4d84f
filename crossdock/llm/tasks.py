"""Helpers for running vectorized code on Spark in bounded-size chunks and checkpointing step results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossdock.llm.arrays import sizes_to_offsets, iter_chunk_slices
from crossdock.session import briefly_set
from crossdock.sources.scratch import create_scratch_dir, scratch_scope

Columns = Sequence[np.ndarray | pa.Array | list]

# Vectorized code uses tens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 18
_ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CELLS_PER_ROW = 1 << 11


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default 64 MB Arrow batch limit unless the session overrides it. It cannot be set per call."""
    key, value = _ARROW_BATCH_LIMIT_CONF
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _slice_by_byte_size(column: pa.Array, limit: int) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return iter_chunk_slices(sizes_to_offsets(sizes.fill_null(0).to_numpy()), limit)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `CHUNK_BYTES` in its `text` column."""
    for batch in batches:
        for chunk in _slice_by_byte_size(batch["text"], CHUNK_BYTES):
            yield batch[chunk]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column],
    schema: str,
    *,
    portion_bytes: int = CHUNK_BYTES,
    keep: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to Arrow arrays of `input_cols`.

    Each call receives about `portion_bytes` of the first input column. Only `input_cols` leave the JVM. If `df` is a
    join result, `keep` specifies the side whose columns are retained.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_chunks(*arrays):
        chunks = _slice_by_byte_size(arrays[0], portion_bytes)
        batches = [
            _to_record_batch(func(*(array[chunk] for array in arrays)), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # A generator expression evaluates the UDF once. A projection would re-evaluate it for each filter on its output.
    new_cols = F.inline(
        F.array(F.arrow_udf(apply_in_chunks, spark_schema)(*input_cols))
    )
    source_df = df if keep is None else keep
    passthrough_cols = [
        source_df[f"`{name.replace('`', '``')}`"]
        for name in source_df.columns
        if name.lower() not in spark_schema.names
    ]
    return df.select(*passthrough_cols, new_cols)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns, converting them to the types in `schema`."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        ),
        schema,
    )


def aggregate_counters(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Aggregate `df` into a counter array of the given `shape` by calling `update(counters, batch)` on each batch.

    Each task fills its own array. The partial counts are summed block by block on the executors, so only one array
    is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        for batch in split_batches(batches):
            update(counters, batch)
        blocks = counters.reshape(-1, _CELLS_PER_ROW)
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        yield nonzero_block_ids, [
            blocks[block_id].tobytes() for block_id in nonzero_block_ids
        ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for block_id, cells in zip(*batch.to_pydict().values()):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(cells, np.int64)
        yield list(sums), [cells.tobytes() for cells in sums.values()]

    schema = "piece int, cells binary"
    counters = np.zeros(shape, np.int64)
    for block_id, cells in map_batches(
        map_batches(df, count_partition, schema).repartition("piece"),
        merge_counts,
        schema,
    ).collect():
        counters.reshape(-1, _CELLS_PER_ROW)[block_id] = np.frombuffer(cells, np.int64)
    return counters


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and write its result to the shared checkpoint directory.

    The step's scratch tables and shuffle files are then released, so they never accumulate on disk across steps,
    and losing an executor requires recomputing at most the current step.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_dir(spark, 'step')}/rows"
        with scratch_scope(), briefly_set(spark, _SHUFFLE_CLEANUP_CONF, True):
            result = step(df, *args, **kwargs)
            result.write.parquet(path, compression="zstd")
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
