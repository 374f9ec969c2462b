"""DataFrame plumbing shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.sources.shipping import ship_package
from spendscope.sources.tables import storage_root


#: Rows of an Arrow batch that are worked on at a time, so that a worker holds few results.
ROWS_AT_ONCE = 300
#: Rows that Spark sends to a worker at once. Its own default suits short rows; as many texts would fill the executors' memory outside the heap.
ROWS_SENT = 1000
ROWS_SENT_SETTING, SPARK_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def name_of(column: str) -> str:
    """A column name quoted for use in an expression."""
    return "`" + column.replace("`", "``") + "`"


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for long rows: small batches, and no freed memory kept by a worker that waits for its next task.

    The session's batch size is lowered to ``ROWS_SENT`` unless it was chosen by the user.
    """
    if df.sparkSession.conf.get(ROWS_SENT_SETTING) == SPARK_DEFAULT:
        df.sparkSession.conf.set(ROWS_SENT_SETTING, ROWS_SENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, schema)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[T.StructField],
    fn: Callable[..., list[pa.Array]],
    keep: Sequence[str] | None = None,
    rows_at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """Add columns that ``fn`` computes from the Arrow arrays of the ``inputs`` columns.

    ``keep`` names the columns to carry along (default: all). A carried column
    with the name of a new one gives way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    # A carried input is sent once only.
    more = [c for c in dict.fromkeys(inputs) if c not in kept]
    place = [(kept + more).index(c) for c in inputs]
    source = df.select(*[F.col(name_of(c)) for c in kept], *[F.col(name_of(c)).alias(f"__input{i}") for i, c in enumerate(more)])
    schema = T.StructType([*source.schema.fields[: len(kept)], *fields])
    names, n = schema.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, rows_at_once):
                columns = whole.slice(low, rows_at_once).columns
                yield pa.RecordBatch.from_arrays([*columns[:n], *fn(*[columns[i] for i in place])], names=names)

    ship_package(df.sparkSession)
    return map_batches(source, run, schema)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of the cluster's shared storage that no other run uses."""
    root = storage_root(spark)
    return f"{root if ':/' in root else f'file://{root}'}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(id_col: str, modulus: int, remainder: int) -> F.Column:
    """True for rows held out of training: crc32 of the id as text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(name_of(id_col)).cast("string").cast("binary")) % modulus == remainder, F.lit(False))
