"""Keep the newest version of each key."""

from pyspark.sql import Column, DataFrame, Window, functions as F

# Load order decides which version is newest: later load, then later line in
# the file, then the greater file name (files of one load can tie otherwise).
NEWEST_FIRST = ("_loaded_at", "_file_row", "_file_name")


def latest_per_key(df: DataFrame, keys: list[str | Column], order: tuple[str, ...] = NEWEST_FIRST) -> DataFrame:
    """One row per distinct key, the row that sorts first by ``order`` descending.

    NULL keys form one group. ``order`` columns need not be projected by the
    caller afterwards. Catalyst turns ``row_number() = 1`` into a
    ``WindowGroupLimit`` on both sides of the shuffle, so each map task already
    keeps one row per key and a hot key (such as the NULL group) reaches the
    reducer as at most one row per map task.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
