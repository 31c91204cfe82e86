"""Run Python functions on the executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railspark.plans.checkpoints import get_app_scratch_dir
from railspark.sources.files import Folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over batches of at most `BATCH_BYTES`. A larger row gets its own batch."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, transferring the data in Arrow batches."""
    build_batch = make_batch_builder(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            output_rows = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                for row in func(*values):
                    output_rows.append(row)
                    if len(output_rows) == BATCH_ROWS:
                        yield build_batch(output_rows)
                        output_rows = []
            if output_rows:
                yield build_batch(output_rows)

    return map_batches(df, process_partition, schema)


def make_batch_builder(schema: str) -> Callable[[list[tuple]], pa.RecordBatch]:
    """Return a function that tasks can use to convert tuples to an Arrow batch with this schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows), arrow_schema, strict=True)
        return pa.record_batch(
            [pa.array(v, field.type) for v, field in columns], arrow_schema
        )

    return build_batch


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit Spark's Arrow batch size.

    The JVM and Python each buffer several copies of a batch off-heap, which takes hundreds of
    megabytes per core at Spark's default size. A size already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES // 2)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that join later."""
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(resources.files(package), package):
            archive.writestr(path, source)
    folder = Folder(spark, get_app_scratch_dir(spark))
    name = f"{package}-{uuid4().hex}.zip"
    folder.create_file(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
