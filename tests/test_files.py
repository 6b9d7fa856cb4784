"""Tests that task memory usage stays bounded regardless of file count."""

import tracemalloc

from pyspark.sql import functions as F

from pestlake.sources import files
from pestlake.sources.files import Folder, list_files


def test_large_directory_is_fully_listed_with_bounded_memory(spark, tmp_path):
    (tmp_path / "below").mkdir()
    names = [".hidden", "é %20.json", *(f"{index}.json" for index in range(5000))]
    for name in [*names, "below/deep.json"]:
        (tmp_path / name).touch()
    for recursive, expected in ((False, names), (True, [*names, "below/deep.json"])):
        listing = list_files(
            spark, str(tmp_path), ["", "missing"], recursive=recursive
        ).collect()
        assert sorted(row.path for row in listing) == sorted(expected)

    folder = Folder.at(spark, str(tmp_path))
    tracemalloc.start()
    try:
        assert sum(1 for _ in folder.files("")) == len(names)
        assert tracemalloc.get_traced_memory()[1] < 200_000
    finally:
        tracemalloc.stop()


def test_writer_receives_size_limited_batches(spark):
    def check_batch_size(batch):
        if batch.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")

    bodies_df = spark.range(200, numPartitions=1).select(
        F.rpad("id", 100_000, " ").alias("body")
    )
    files._for_each_batch(bodies_df, check_batch_size)
