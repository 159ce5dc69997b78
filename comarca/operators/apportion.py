"""Highest averages (D'Hondt) apportionment of whole units, without iterating unit by unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from comarca.functions.ratios import exact_product, floor_divide, ratio_sort_keys
from comarca.operators.aggregates import count_by
from comarca.operators.joins import join_totals, lookup_join
from comarca.operators.ordering import add_group_row_number
from comarca.storage import materialize

BIDS_PER_CHUNK = 10_000


def apportion(claims: DataFrame, group: str, budget: Column) -> DataFrame:
    """Add the units ``granted`` to each claim, given its ``id``, ``weight`` and units ``held``.

    ``budget`` is an aggregate expression over a group's claims. The result is equivalent to
    allocating each unit in turn to the highest ``weight / (units so far + 1)``, breaking ties by
    the lowest id. Weights must be positive.
    """
    claims = materialize(claims)
    totals = claims.groupBy(group).agg(
        budget.alias("budget"),
        F.sum("weight").alias("total_weight"),
        (budget + F.sum("held") + count("*")).alias("ample_units"),
    )
    # Flooring loses less than one unit per claim, so the quotas of ample_units cover the budget
    # and no bid beyond a claim's quota can win.
    weight, held, chunk_start, num_bids = map(col, ("weight", "held", "first", "bids"))
    quota = floor_divide(exact_product(weight, col("ample_units")), col("total_weight"))
    chunk_end = least(chunk_start + BIDS_PER_CHUNK - 1, num_bids)
    all_bids = (
        lookup_join(claims, totals, [group], "inner")
        .withColumn("bids", least(quota - held, col("budget")))
        .where(num_bids > 0)
        .withColumn("first", explode(sequence(lit(1), num_bids, lit(BIDS_PER_CHUNK))))
        .repartition(claims.sparkSession.sparkContext.defaultParallelism, "id", "first")
        .withColumn("nth", explode(sequence(chunk_start, chunk_end)))
        .select(group, "id", "weight", "held", "budget", "nth")
    )
    quotient_keys = ratio_sort_keys(weight, held + col("nth"))
    ranked_bids = add_group_row_number(
        all_bids, [group], [*(key.desc() for key in quotient_keys), "id"], "turn"
    )
    winning_bids = ranked_bids.where(col("turn") <= col("budget"))
    return join_totals(claims, "id", count_by(winning_bids, ["id"], "granted"))
