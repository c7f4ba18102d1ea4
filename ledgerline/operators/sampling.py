"""Row sampling for manual review.

Each row of a table's files is kept independently with the same probability, so every stratum (for
example each delivered region text) is sampled at that rate without knowing the strata in advance
and without any shuffle. The draw is a hash of the row's place in its file, so it does not depend on how
Spark splits the files between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 1 << 40


def sample_file_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of ``df``, read from Parquet files, kept with probability ``fraction``.

    The same files and seed give the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(DRAWS))
    return df.where(draw < int(fraction * DRAWS))
