"""Gap-free sequential ids in a global order, without a single-partition window."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.session import partitions_for, scratch_path


def file_number(name: str) -> int:
    """The partition a written file belongs to; names order as text only up to 99,999."""
    return int(re.match(r"part-(\d+)", name)[1])


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: Column | int = 1,
    num_partitions: int | None = None,
    cache_input: bool = True,
    range_by: Sequence[str] | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, with no gaps.

    ``order_by`` must be unique per row; the ids then depend only on the
    data, never on how it is partitioned.  ``range_by``, the first columns of
    ``order_by``, keeps long values of the others out of the sampled bounds.

    Plan: range-partition on the ordering key (the sampled bounds split a
    hot key prefix across tasks), sort within partitions and write the
    result as a Parquet table in the shared checkpoint folder, which cuts
    the lineage and survives executor loss.  The writer names files in
    partition order, so a row's global rank is the number of rows in the
    files before its own (one count per file) plus its position inside the
    file (``_metadata.row_index``).  Readers of the numbered table get
    columnar Parquet scans with pruning and pushdown; those that leave out the
    id don't compute it.
    """
    spark = df.sparkSession
    # Cache the input so the range-bound sampling job and the write do not
    # both recompute it (callers whose input is already cached skip this).
    cached = df.persist() if cache_input else df
    folder = scratch_path(spark, "ordered")
    # An explicit count (at least the shuffle setting, at least the input's
    # partitions, more for many rows): each range becomes one file, and the
    # files are what later reads parallelise over.  Letting adaptive execution
    # merge small ranges would leave a small table in one unsplittable file.
    n = num_partitions or max(partitions_for(spark, cached.count()), df.rdd.getNumPartitions())
    cached.repartitionByRange(n, *(range_by or order_by)).sortWithinPartitions(*order_by).write.option("maxRecordsPerFile", 0).parquet(folder)
    if cache_input:
        cached.unpersist()

    written = spark.read.parquet(folder)
    located = written.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    counted = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).collect()
    sizes = {file_number(r["_file"]): r["_n"] for r in counted}
    offsets = [0, *accumulate(sizes.get(number, 0) for number in range(max(sizes, default=0)))]
    base = start if isinstance(start, Column) else F.lit(start)
    # One constant and no join: a reader without the id doesn't even look at the files' names.
    offset = F.get(F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>"), F.split_part("_file", F.lit("-"), F.lit(2)).cast("int"))
    return located.withColumn(id_col, (base + offset + F.col("_idx")).cast("long")).drop("_file", "_idx")
