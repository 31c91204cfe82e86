"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from railspark.llm import workers


@pytest.mark.parametrize(
    ("given", "used"), [(None, "2097152"), ("50000000", "50000000")]
)
def test_batch_size_is_capped_regardless_of_session_config(spark, given, used):
    session = spark.newSession()
    if given:
        session.conf.set(workers.BATCH_BYTES_SETTING, given)
    df = session.range(100, numPartitions=1).select(
        repeat(lit("x"), 200_000).alias("text")
    )
    batch_sizes = workers.map_batches(
        df,
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes.collect()) <= workers.BATCH_BYTES
    assert session.conf.get(workers.BATCH_BYTES_SETTING) == used
