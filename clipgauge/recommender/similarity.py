"""Item-item similarity between videos, based on the users who like them (their fans).

A few heavy users may like nearly everything, and three of them are enough to make all those videos similar. Such
pairs are never fully enumerated. Videos with the same heavy users and the same fan count form an equivalence class,
and only the first few videos of a class can reach a top-k list through heavy users alone. Pairs that also share a
regular user are found by the overlap join. The result is exact in both cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from clipgauge.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    find_largest_groups,
    find_overlapping_pairs,
)
from clipgauge.operators.ranking import top_per_group
from clipgauge.operators.skew import salted_join
from clipgauge.recommender.evaluation import FAVOURITE_RATING
from clipgauge.recommender.model import USER_ITEM_KEY
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table

HEAVY_USER_THRESHOLD = 8 * MAX_SMALL_GROUP_SIZE
_MAX_HEAVY_USERS = 64


def _cosine_similarity() -> Column:
    return col("common_fans") / sqrt(col("fans").cast("double") * col("partner_fans"))


def _nearest(partners: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        partners, ["item"], [F.round(_cosine_similarity(), 9).desc(), "partner"], k
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``(item, partner, fans, partner_fans, common_fans)``."""
    directions = (
        f"struct(item_{src} AS item, item_{dst} AS partner, groups_{src} AS fans, groups_{dst} AS partner_fans)"
        for src, dst in ("ab", "ba")
    )
    return pairs.selectExpr(
        f"inline(array({', '.join(directions)}))", "overlap AS common_fans"
    )


def _find_heavy_user_neighbours(
    likes: DataFrame, giants: list, k: int, min_common_fans: int
) -> DataFrame:
    """Find each item's nearest neighbours, counting only heavy users (``giants``) as common fans."""
    items = checkpoint(
        likes.groupBy("item")
        .agg(
            sort_array(collect_list(when(col("group").isin(giants), col("group")))),
            count("*"),
        )
        .toDF("item", "giants", "fans")
        .filter(size("giants") >= min_common_fans)
    )
    class_key = ["giants", "fans"]
    # Keep k + 1 items because self-pairs are filtered out later.
    classes = (
        top_per_group(items, class_key, ["item"], k + 1)
        .groupBy(*class_key)
        .agg(collect_list("item").alias("firsts"))
    )
    classes = checkpoint(classes.select(struct(*class_key, "firsts").alias("item")))

    inter_class = _symmetrise_pairs(
        find_overlapping_pairs(
            classes.withColumn("group", explode("item.giants")), min_common_fans
        )
    )
    intra_class = classes.selectExpr(
        "item", "item AS partner", "bigint(size(item.giants)) AS common_fans"
    )
    candidates = (
        inter_class.select(*intra_class.columns)
        .union(intra_class)
        .select(
            struct("item.giants", "item.fans").alias("item"),
            "item.fans",
            explode("partner.firsts").alias("partner"),
            col("partner.fans").alias("partner_fans"),
            "common_fans",
        )
    )
    neighbours = _nearest(candidates, k + 1).select(
        "item.*", "partner", "partner_fans", "common_fans"
    )
    return (
        salted_join(items, neighbours, class_key)
        .filter(col("item") != col("partner"))
        .drop("giants")
    )


def find_similar_videos(
    ratings: DataFrame,
    k: int = 10,
    min_common_fans: int = 3,
    giant_size: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return each item's top ``k`` neighbours by cosine similarity of fan sets, with at least ``min_common_fans`` shared."""
    high_ratings = ratings.filter(col("rating") >= FAVOURITE_RATING)
    likes = checkpoint(
        high_ratings.select(*USER_ITEM_KEY).distinct().toDF("group", "item")
    )
    heavy_users = find_largest_groups(likes, giant_size, _MAX_HEAVY_USERS)
    candidates = _symmetrise_pairs(
        find_overlapping_pairs(likes, min_common_fans, giants=heavy_users)
    )
    if len(heavy_users) >= min_common_fans:
        # If both methods find a pair, take the max: the overlap join has the full count.
        candidates = (
            candidates.unionByName(
                _find_heavy_user_neighbours(likes, heavy_users, k, min_common_fans)
            )
            .groupBy("item", "partner", "fans", "partner_fans")
            .agg(F.max("common_fans").alias("common_fans"))
        )
    return _nearest(candidates, k).select(
        col("item").alias("item_id"),
        "place",
        col("partner").alias("similar_item_id"),
        "common_fans",
        _cosine_similarity().alias("similarity"),
    )


def run_similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar videos for each video, based on shared fans."""
    return find_similar_videos(load_table(spark, data_dir, "video_ratings"))
