"""Match order within each log, and the most recent matches.

Match order is date, tournament_no, game_no, each ascending with nulls
last, then a tie-break column (``row_id`` for landed lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.schema import MATCH_ORDER_COLUMNS
from matchlog.session import materialize


def match_order(tiebreak: Sequence[str] = ("row_id",)) -> list[Column]:
    """Sort expressions for match order (oldest first)."""
    return [F.col(c).asc_nulls_last() for c in MATCH_ORDER_COLUMNS] + [F.col(c).asc() for c in tiebreak]


def reverse_match_order(tiebreak: Sequence[str] = ("row_id",)) -> list[Column]:
    """Sort expressions for reversed match order (latest first)."""
    return [F.col(c).desc_nulls_first() for c in MATCH_ORDER_COLUMNS] + [F.col(c).desc() for c in tiebreak]


def match_order_key(tiebreak: Sequence[str] = ("row_id",)) -> Column:
    """Match order as one comparable struct, for use in aggregates."""
    return F.struct(
        F.col("date").isNull(), F.coalesce(F.col("date"), F.lit("1970-01-01").cast("timestamp_ntz")),
        F.col("tournament_no").isNull(), F.coalesce(F.col("tournament_no"), F.lit(0)),
        F.col("game_no").isNull(), F.coalesce(F.col("game_no"), F.lit(0)), *tiebreak,
    )


def position_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Add ``name``, the 1-based position of each row within its ``keys`` group in ``order``.

    ``order`` must be a total order within each group. A window would sort
    each group in a single task, which fails when one group holds a large
    share of all rows (or when there are no keys at all). Instead the rows
    are range-partitioned on (keys, order), so a large group is spread over
    many partitions in order; each partition is sorted locally, a row's
    local position comes from ``monotonically_increasing_id`` (consecutive
    within a partition), and a small per-(partition, group) count table
    gives each partition's offset within its group. Both read the placed rows
    from one checkpoint: ranges come from a sample, so computing the
    placement twice could draw different borders. Null group keys form one
    group.
    """
    keys = list(keys)
    full_order = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    placed = materialize(
        df.repartitionByRange(*full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    counts = placed.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    return (
        placed.join(offsets, cond)
        .withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
        .drop("_part", "_pos", "_first", "_offset", "_o_part", *[f"_o_{k}" for k in keys])
    )


def match_sequence(df: DataFrame, keys: Sequence[str] = ("team_id",), tiebreak: Sequence[str] = ("row_id",)) -> DataFrame:
    """Add ``seq``, the 1-based position of every row in its log's match order."""
    return position_in_order(df, keys, match_order(tiebreak), "seq")


def last_n(df: DataFrame, n: int, keys: Sequence[str] = ("team_id",), tiebreak: Sequence[str] = ("row_id",),
           with_seq: bool = True) -> DataFrame:
    """The ``n`` latest rows of every log, with ``recency`` (1 = latest).

    Undated rows sort last in match order, so they count as the most
    recent. The ranking window gets a map-side group limit, so only ``n``
    rows per log and mapper are shuffled. With ``with_seq``, ``seq`` is
    derived from the log's row count instead of numbering the whole log.
    """
    if n < 0:
        raise ValueError(f"the number of recent matches must not be negative, got {n}")
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*reverse_match_order(tiebreak))
    recent = df.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)
    if not with_seq:
        return recent
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_log_rows"))
    return (
        recent.join(sizes, keys)
        .withColumn("seq", (F.col("_log_rows") - F.col("recency") + 1).cast("bigint"))
        .drop("_log_rows")
    )
