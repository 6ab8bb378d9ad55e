"""Text analysis of titles and tags.

Words are sequences of letters in any script and are counted over all readings. Keywords are ASCII only and
are counted over the audience readings, as in the reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    try_divide,
    when,
)

from clipgauge.functions.periods import week_start
from clipgauge.functions.text import keywords, tag_set, words
from clipgauge.operators.enrichment import (
    filter_valid_stats_day,
    filter_non_empty_titles,
)
from clipgauge.operators.overlap import find_overlapping_pairs
from clipgauge.operators.ranking import top_overall, top_per_group
from clipgauge.plans.readings import load_audience
from clipgauge.plans.reports import keyword_counts
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table


def explode_title_words(df: DataFrame) -> DataFrame:
    """Tokenize titles into one row per ``word`` occurrence."""
    return filter_non_empty_titles(df).select(
        explode(words(col("title"))).alias("word")
    )


def count_words(df: DataFrame) -> DataFrame:
    """Count occurrences of each word in the titles."""
    return explode_title_words(df).groupBy("word").agg(count("*").alias("freq"))


def get_top_words(word_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words from the output of ``count_words``."""
    return top_overall(word_counts, [desc("freq"), "word"], k)


def find_rising_keywords(audience: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per week by week-over-week increase in frequency."""
    weekly_counts = keyword_counts(
        filter_valid_stats_day(audience).withColumn(
            "week_start", week_start(col("stats_day"))
        ),
        ["week_start"],
    )
    token_window = Window.partitionBy("token").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(token_window)) == 7
    rising_keywords = (
        weekly_counts.withColumn(
            "previous_freq",
            when(is_consecutive, lag("freq").over(token_window)).otherwise(0),
        )
        .withColumn("gain", col("freq") - col("previous_freq"))
        .filter(col("gain") > 0)
    )
    top_keywords = top_per_group(
        rising_keywords, ["week_start"], [desc("gain"), "token"], k
    )
    return top_keywords.select(
        "week_start", "place", "token", "freq", "previous_freq", "gain"
    )


def rank_category_keywords(audience: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per category by TF-IDF, treating each category as a document."""
    term_counts = checkpoint(keyword_counts(audience, ["category_id"]))
    num_categories = term_counts.agg(count_distinct("category_id")).scalar()
    idf = log(col("all_categories") / count("*").over(Window.partitionBy("token")))
    scored = term_counts.withColumn("all_categories", num_categories).withColumn(
        "score", col("freq") * idf
    )
    top_keywords = top_per_group(
        scored.filter(col("score") > 0),
        ["category_id"],
        [F.round("score", 6).desc(), "token"],
        k,
    )
    return top_keywords.select("category_id", "place", "token", "freq", "score")


def _preaggregate_readings(audience: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate readings by ``columns`` so that text is tokenized once per video, not once per day."""
    return audience.groupBy(*columns).agg(
        count("*").alias("readings"), F.sum("engagement_rate").alias("rates")
    )


def _mean_rate() -> Column:
    return F.sum("rates") / F.sum("readings")


def _count_distinct_non_empty(column: str) -> Column:
    return count_distinct(nullif(col(column), lit("")))


def compute_keyword_engagement(audience: DataFrame, min_videos: int = 5) -> DataFrame:
    """Compute the mean engagement rate of readings per title keyword, and its ``lift`` over the overall mean."""
    return (
        _preaggregate_readings(audience, "video_id", "title")
        .withColumn("token", explode(array_distinct(keywords(col("title")))))
        .groupBy("token")
        .agg(
            _count_distinct_non_empty("video_id").alias("num_videos"),
            F.sum("readings").alias("num_records"),
            _mean_rate().alias("avg_rate"),
        )
        .filter(col("num_videos") >= min_videos)
        .withColumn(
            "lift",
            try_divide("avg_rate", audience.agg(avg("engagement_rate")).scalar()),
        )
    )


def find_keyword_pairs(audience: DataFrame, min_titles: int = 3) -> DataFrame:
    """Find keyword pairs that co-occur in at least ``min_titles`` distinct titles.

    A ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    distinct_titles = audience.select("title").dropna().distinct()
    titles = checkpoint(
        distinct_titles.withColumn("group", monotonically_increasing_id())
    )
    title_keywords = titles.select(
        "group", explode(array_distinct(keywords(col("title")))).alias("item")
    )
    expected_overlap = (
        col("groups_a").cast("double")
        * col("groups_b")
        / titles.agg(count("*")).scalar()
    )
    return find_overlapping_pairs(title_keywords, min_titles).select(
        col("item_a").alias("token_a"),
        col("item_b").alias("token_b"),
        col("overlap").alias("num_titles"),
        (col("overlap") / expected_overlap).alias("lift"),
    )


def build_tag_report(audience: DataFrame) -> DataFrame:
    """Compute reading, video and channel counts and the mean engagement rate per tag."""
    return (
        _preaggregate_readings(audience, "video_id", "channel_title", "tags")
        .withColumn("tag", explode(tag_set(col("tags"))))
        .groupBy("tag")
        .agg(
            F.sum("readings").alias("num_records"),
            _count_distinct_non_empty("video_id").alias("num_videos"),
            _count_distinct_non_empty("channel_title").alias("num_channels"),
            _mean_rate().alias("avg_rate"),
        )
    )


def run_title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in all titles, in any script."""
    return count_words(load_table(spark, data_dir, "video_stats"))


def run_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words."""
    return get_top_words(count_words(load_table(spark, data_dir, "video_stats")))


def run_rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten title keywords with the largest frequency increase in each week."""
    return find_rising_keywords(load_audience(spark, data_dir))


def run_category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten title keywords per category by TF-IDF."""
    return rank_category_keywords(load_audience(spark, data_dir))


def run_keyword_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean engagement rate and lift per title keyword."""
    return compute_keyword_engagement(load_audience(spark, data_dir))


def run_keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword pairs that co-occur in titles."""
    return find_keyword_pairs(load_audience(spark, data_dir))


def run_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage counts and the mean engagement rate per tag."""
    return build_tag_report(load_audience(spark, data_dir))
