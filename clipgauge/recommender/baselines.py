"""An additive bias model used as a baseline for the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clipgauge.operators.skew import SaltedLayout, find_hot_keys
from clipgauge.recommender.model import USER_ITEM_KEY, union_users_and_items
from clipgauge.sources.reuse import cached, checkpoint
from clipgauge.sources.tables import load_table


def fit_rating_biases(
    ratings: DataFrame, iterations: int = 10, damping: int = 10
) -> DataFrame:
    """Model each rating as the global mean plus an item bias and a user bias.

    Each iteration fits the item biases to the residuals left by the user biases, and then vice versa.
    ``damping`` shrinks the biases of ids with few ratings towards zero. The ratings are partitioned once by
    user and once by item, so an iteration shuffles only biases and partial sums.
    """
    pair_totals = checkpoint(
        ratings.groupBy(*USER_ITEM_KEY).agg(
            count("*").alias("votes"), F.sum("rating").alias("stars")
        )
    )
    global_mean = pair_totals.agg(F.sum("stars") / F.sum("votes")).first()[0] or 0.0
    hot_keys = find_hot_keys(pair_totals, *USER_ITEM_KEY)
    user_layout = SaltedLayout(pair_totals, "user_id", hot_keys)
    item_layout = SaltedLayout(pair_totals, "item_id", hot_keys)

    def repartition_and_sort(layout: SaltedLayout) -> DataFrame:
        return layout.dealt.repartition(*layout.on).sortWithinPartitions(*layout.on)

    def fit_biases(key: str, pairs_with_bias: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("stars") - col("votes") * (global_mean + col("bias")))
        bias = residual_sum / (F.sum("votes") + damping)
        return pairs_with_bias.groupBy(key).agg(
            F.sum("votes").alias("num_ratings"), bias.alias("bias")
        )

    with cached(repartition_and_sort(user_layout)) as by_user, cached(
        repartition_and_sort(item_layout)
    ) as by_item:
        pairs_with_bias = pair_totals.withColumn("bias", lit(0.0))
        for _ in range(iterations):
            item_biases = fit_biases("item_id", pairs_with_bias)
            user_biases = checkpoint(
                fit_biases(
                    "user_id",
                    by_item.join(item_layout.copied(item_biases), item_layout.on),
                )
            )
            pairs_with_bias = by_user.join(
                user_layout.copied(user_biases), user_layout.on
            )
        item_biases = checkpoint(item_biases)

    return (
        union_users_and_items(user_biases, item_biases)
        .withColumn("adjusted_rating", global_mean + col("bias"))
        .drop("bias")
    )


def run_rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bias baseline to separate video quality from user rating bias."""
    return fit_rating_biases(load_table(spark, data_dir, "video_ratings"))
