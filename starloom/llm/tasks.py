"""Run Python functions in Spark tasks on bounded-size chunks of Arrow data."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starloom.session import configure_worker_pythonpath

# Target bytes or list elements per chunk, chosen so working arrays fit in the CPU cache. Values are never split.
CHUNK_SIZE = 2**20
# Arrow batch size sent to a worker, unless set on the session. A worker uses several times this much memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# A batch of results in columnar form. Each column is an Arrow array, a NumPy array or a list.
type Columns = list


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices that split a string, binary or list array into consecutive chunks."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // CHUNK_SIZE
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def make_chunked_udf(
    function: Callable[..., pa.Array | list], returns: str
) -> Callable[..., Column]:
    """Wrap a function that returns one value per row as an Arrow UDF, chunked by the size of its first argument."""
    _configure_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = [
            function(*(array[chunk] for array in arrays))
            for chunk in iter_chunk_slices(arrays[0])
        ]
        return pa.concat_arrays(
            [_to_arrow_array(result, arrow_type) for result in results or [[]]]
        )

    # Mark as nondeterministic, or the optimizer may re-evaluate the UDF for each reference to its result.
    return F.arrow_udf(apply_in_chunks, returns).asNondeterministic()


def map_chunks(
    rows: DataFrame,
    chunk_by: str,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    returns: str,
) -> DataFrame:
    """Call ``function`` once per partition, passing its rows in chunks sized by the ``chunk_by`` column."""
    _configure_batch_size(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch[chunk_by])
        ):
            yield _to_record_batch(columns, schema)

    return rows.mapInArrow(apply_in_chunks, returns)


def map_shards(
    rows: DataFrame,
    key: str,
    shards: int,
    function: Callable[[pa.Table], Columns],
    returns: str,
) -> DataFrame:
    """Hash-partition rows by ``key`` into ``shards`` and call ``function`` on each. A shard must fit in memory."""
    _configure_batch_size(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def apply_to_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(function(shard), schema)])

    sharded = rows.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards)))
    return sharded.groupBy("shard").applyInArrow(apply_to_shard, returns)


def _configure_batch_size(spark: SparkSession) -> None:
    configure_worker_pythonpath(spark)
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = zip(columns or [[]] * len(schema), schema.types, strict=True)
    return pa.record_batch(
        [_to_arrow_array(values, arrow_type) for values, arrow_type in typed_columns],
        schema=schema,
    )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
