"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit its target. For the remainder, each document gets an
exponential random key divided by its quality weight. Sorting by key gives a weighted sample without replacement,
and a prefix sum of sizes finds the cutoff key that meets the target. The sort is range-partitioned, so a large
source is spread over many tasks, and it shuffles only keys and sizes, never text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from clipgauge.functions.draws import SEED
from clipgauge.llm.columns import (
    row_as_struct,
    text_or_empty,
    uniform_draw,
    count_words,
)
from clipgauge.operators.ranking import rank_within
from clipgauge.operators.skew import lookup_join
from clipgauge.sources.reuse import materialise

_MIN_WEIGHT = 1e-9


def prose_weight(text: Column | str = "text") -> Column:
    """Return a heuristic quality weight: the fraction of letters and whitespace, raised to the fourth power."""
    text = text_or_empty(text)
    return (1 - regexp_count(text, lit(r"[^\p{L}\s]")) / (length(text) + 1)) ** 4


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join key."""
    return struct("source").alias("origin")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = rank_within(
        documents.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds ``max_epochs``."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity < weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        new_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = new_words_per_weight


def _with_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and its ``cutoff``, the largest key sampled for an extra copy.

    Duplicate rows share a key. ``surplus`` counts the duplicates at the cutoff that do not fit the target.
    """
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainders = targets.select(
        "origin", (col("target") - epochs * col("source_size")).alias("rest")
    )
    sizes = keys.groupBy("origin", "key").agg(
        F.sum("size").alias("size"), count("*").alias("repeats")
    )
    ranked = lookup_join(
        rank_within(sizes, ["origin"], ["key"], total="size"), remainders, "origin"
    )
    # Include a document only if it brings the source closer to its target.
    remaining = col("rest") - (col("running_total") - col("size"))
    row_size = col("size") / col("repeats")
    surplus = greatest(
        col("repeats") - ceil(try_divide(remaining, row_size) - 0.5), lit(0)
    )
    sampled = ranked.filter(row_size / 2 < remaining)
    cutoffs = sampled.groupBy("origin").agg(
        F.max("key").alias("cutoff"), F.max(surplus).alias("surplus")
    )
    return (
        targets.join(cutoffs, "origin", "left")
        .fillna({"surplus": 0})
        .withColumn("epochs", epochs)
    )


def _with_copy_counts(keyed: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source columns and ``copies`` to each row. Only partially sampled duplicates at a cutoff are ranked."""
    extra_copy = coalesce(col("key") <= col("cutoff"), lit(False))
    planned = lookup_join(keyed, sources, "origin").withColumn(
        "copies", col("epochs") + extra_copy.cast("long")
    )
    has_surplus = col("surplus") > 0
    if sources.filter(has_surplus).isEmpty():
        return planned

    is_cutoff_tie = has_surplus & (col("key") == col("cutoff"))
    # The content hash makes the order deterministic. The serial number only breaks ties between identical rows.
    order = {
        "content": xxhash64(to_json(struct(*keyed.columns))),
        "serial": monotonically_increasing_id(),
    }
    ranked = rank_within(
        materialise(planned.filter(is_cutoff_tie).withColumns(order)),
        ["origin"],
        list(order),
    )
    resolved_ties = ranked.withColumn(
        "copies", col("epochs") + (col("place") > col("surplus")).cast("long")
    )
    return planned.filter(~is_cutoff_tie).unionByName(
        resolved_ties.select(*planned.columns)
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that specifies the number of copies of each document in a corpus.

    Documents are never split, so a source misses its target by at most half a document. Keys depend only on id, text
    and seed, so results are reproducible. Duplicate rows are sampled together, up to as many as fit the target.
    A null source is treated as its own group.
    """

    keyed_documents: DataFrame
    drawn: DataFrame
    sources: DataFrame

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        source_weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 2,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = SEED,
    ) -> "Mix":
        """Plan a mix of ``budget_share`` times the corpus size, using each source at most ``max_epochs`` times.

        ``source_weights`` has a ``weight`` per ``source``; sources with no positive weight or no words are
        excluded. ``size`` defaults to the word count and ``quality`` to ``prose_weight``. Documents with null or
        non-positive quality are sampled last.
        """
        quality = greatest(
            nanvl(prose_weight() if quality is None else quality, lit(0.0)),
            lit(_MIN_WEIGHT),
        )
        keyed_docs = documents.select(
            row_as_struct(documents),
            "doc_id",
            _null_safe_source_key(),
            coalesce(count_words() if size is None else size, lit(0))
            .cast("long")
            .alias("size"),
            (-log(uniform_draw("doc_id", "text", seed=seed)) / quality).alias("key"),
        )
        keys = materialise(keyed_docs.drop("row"))

        weights = (
            source_weights.filter(col("weight") > 0)
            .groupBy(_null_safe_source_key())
            .agg(F.max("weight").alias("weight"))
        )
        sizes = keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = materialise(
            sizes.join(weights, "origin", "left").fillna({"weight": 0})
        )
        return cls(
            keyed_docs,
            keys,
            materialise(
                _with_cutoffs(keys, _with_targets(sources, budget_share, max_epochs))
            ),
        )

    def report(self) -> DataFrame:
        """Return each row's size and total sampled size (``taken``), with its source's size and ``target``."""
        sampled_size = (col("copies") * col("size")).alias("taken")
        planned = _with_copy_counts(self.drawn, self.sources)
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all original columns, repeating each row by its copy count."""
        planned = _with_copy_counts(
            self.keyed_documents.select("row", "origin", "key"), self.sources
        )
        return planned.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")
