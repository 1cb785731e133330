"""Fixed-size random sampling that is deterministic regardless of input partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, log1p, sequence

from rooftop.functions.randomness import SEED, uniform
from rooftop.operators.ordering import top_k_per_group

SCATTER_SAMPLE_SIZE = 1000


def sample_groups(
    df: DataFrame,
    by: Sequence[str],
    sample_size: int = SCATTER_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `sample_size` rows per group without replacement.

    The `weight` column is the number of input rows that each sampled row represents.

    Each row gets a random exponential arrival time and the earliest are selected. Duplicate rows
    are counted first, and only their `sample_size` earliest times are generated, as cumulative sums
    of the spacings between order statistics (Renyi 1953). Sampling remains exact for any number of
    duplicates.
    """
    draw_no, n = col("_draw_no"), col("_n")
    n_sampled = least(n, lit(sample_size))
    spacing = -log1p(-uniform("sample", *df.columns, draw_no, seed=seed)) / (
        n - draw_no + 1
    )
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_n"))
    candidates = (
        row_counts.withColumn("_draw_no", explode(sequence(lit(1), n_sampled)))
        .withColumn(
            "_time",
            F.sum(spacing).over(Window.partitionBy(*df.columns).orderBy(draw_no)),
        )
        .select(*df.columns, "_time")
    )
    group_sizes = row_counts.groupBy(*by).agg(F.sum(n).alias("_n"))
    sampled = top_k_per_group(candidates, ["_time"], by, sample_size).join(
        group_sizes, list(by)
    )
    return sampled.select(*df.columns, (n / n_sampled).alias("weight"))
