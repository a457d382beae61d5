"""Ordered positions inside large groups without sorting a whole group in one task.

Rows are first ranked inside (group, bucket) pieces, where the bucket is a
coarse key that never decreases along the order (a minute of the timestamp,
a prefix of the text). A small table of piece sizes then gives each piece
its starting offset with a running sum per group. The position of a row is
its piece offset plus its rank inside the piece: exact, and a group holding
a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, by: list[str], order: list[Column], bucket: Column,
              name: str = "position", descending: bool = False) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``by`` group.

    ``order`` are the sort columns (already carrying asc/desc); ``bucket``
    must be monotone along that order (ascending, or descending when
    ``descending`` is set). ``by`` may be empty for one global numbering.
    """
    d = df.withColumn("_bucket", bucket)
    piece = Window.partitionBy(*by, "_bucket").orderBy(*order)
    d = d.withColumn("_rank", F.row_number().over(piece))
    sizes = d.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    b = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = (Window.partitionBy(*by).orderBy(b)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*by, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (d.join(offsets, [*by, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_offset"))
