"""Training samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.operators.ordering import top_n_per_group

HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, group_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows per value of ``group_col``, a non-null, low-cardinality string column.

    Rows are sampled by content hash, so the result does not depend on partitioning. Each group is prefiltered to
    about twice ``max_rows`` during the scan, so the shuffle size does not grow with the input.
    """
    group_counts = F.create_map(
        *(
            F.lit(item)
            for pair in df.groupBy(group_col).count().collect()
            for item in pair
        )
    )
    hashed_df = df.withColumn(
        "_draw", F.pmod(F.xxhash64(*df.columns), F.lit(HASH_RANGE)) / HASH_RANGE
    )
    prefiltered_df = hashed_df.filter(
        F.col("_draw") * group_counts.cast("map<string, bigint>")[F.col(group_col)]
        < 2 * max_rows
    )
    return top_n_per_group(
        prefiltered_df.distinct(), max_rows, "_rank", [group_col], ["_draw"]
    ).select(*df.columns)
