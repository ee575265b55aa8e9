"""Streams over tables of several files, and page alerts from one large unsorted batch."""

import os
import uuid
from datetime import timedelta

import pytest
from tidewatch.plans import people
from tidewatch.streaming.tables import committed_batches, read_batches


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest tables, with the streamed ones cut into four files in order of arrival."""
    source, target = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    os.symlink(f"{source}/watch_merchants.parquet", f"{target}/watch_merchants.parquet")
    for name, order in (("order_messages", "kafka_offset"), ("person_csv_lines", "line_id")):
        spark.read.parquet(f"{source}/{name}.parquet").repartitionByRange(4, order).write.parquet(f"{target}/{name}.parquet")
    return source, target


def test_half_written_batches_and_failed_listings(spark, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    assert committed_batches(spark, root) == {}
    spark.range(3).write.parquet(f"{root}/batch_id=0/attempt=1")
    spark.range(5).write.parquet(f"{root}/batch_id=0/attempt=2")
    os.rename(f"{root}/batch_id=0/attempt=2/_SUCCESS", f"{root}/batch_id=0/attempt=2/_half")
    assert read_batches(spark, root, spark.range(1).schema).count() == 3
    with pytest.raises(Exception, match="nosuchstore"):
        committed_batches(spark, "nosuchstore://x/y")
