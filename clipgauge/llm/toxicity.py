"""Toxicity scoring with two Kneser-Ney word bigram models, one for toxic and one for ordinary documents.

A passage's margin is its per-word log-likelihood under the toxic model minus that under the ordinary model. A text is
scored by its highest passage margin, so a long harmless section cannot mask an abusive one. For class ``c``,

    P_c(word | context) = (kept_c(context, word) + reserved(context) * P_c(word)) / norm_c(context)

``reserved`` is the backoff mass discounted from a context's bigrams, and is shared by both classes. ``P_c(word)`` has
the same form over continuation counts, and backs off to the pooled continuation counts of both classes. ``kept_c`` is
the discounted count, interpolated between the class-specific and pooled counts according to the strength of the
evidence. A rare n-gram is therefore about equally likely under both models, regardless of class imbalance. The
exception is a rare word whose stem is associated with one class: it inherits that association, which covers
inflections and compounds of an insult.

The counts cover all labelled documents and remain in a Spark table, so the models can grow with the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    when,
)

from clipgauge.llm.arrays import hash_pairs, sizes_to_offsets, expand_counts
from clipgauge.llm.examples import TrainingSample, get_labelled_texts
from clipgauge.llm.logistic import Calibration
from clipgauge.llm.texts import (
    BARE_WORDS,
    TokenSpans,
    TextBlock,
    to_struct_array,
    iter_text_blocks,
    text_udf,
)
from clipgauge.llm.tiers import BroadcastEntries, Tiers
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.sources.reuse import materialise

CLASSES = ("toxic", "ordinary")
# Each entry takes 16 bytes. Larger models join their rarer entries to the passages instead, with the same result.
MAX_BROADCAST_ENTRIES = 6_000_000
# Texts are split into equal passages of at most this many words. Margins are normalised by at least half this length
# so that a single unusual word cannot dominate a very short text.
PASSAGE_WORDS = 128

# Words are encoded as 31-bit hashes >= 2, and 1 marks the start and end of a text. A bigram key packs the context into
# its high half and the word into its low half. If one half is zero, the key represents the other half alone.
_TEXT_BOUNDARY = 1
_HALF_KEY_BITS = 32
_LOW_HALF_MASK = 2**_HALF_KEY_BITS - 1
_BLOCK_BYTES = 2**19
_PASSAGES_SCHEMA = "array<struct<words: double, toxic: double, ordinary: double, pending: array<long>>>"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    Each bigram contributes ``discount`` to the backoff mass, or its whole count if it occurs in fewer than
    ``min_documents`` documents. An n-gram's class-specific counts get half the weight when their log-likelihood ratio
    against the pooled count reaches ``word_doubt`` or ``bigram_doubt``. Bigrams need a higher threshold because
    duplicate documents inflate bigram counts but not continuation counts. Word occurrences are bursty, so the effective
    sample size is capped at ``max_evidence``. Words share a stem if their first ``stem_bytes`` bytes match.
    """

    discount: float = 0.75
    min_documents: int = 3
    word_doubt: float = 7.0
    bigram_doubt: float = 25.0
    max_evidence: float = 20.0
    stem_bytes: int = 6

    def toxic_share(self, prior: Column, evidence_threshold: float) -> Column:
        """Return an n-gram's ``toxic / total`` ratio, shrunk towards ``prior`` when the evidence is weak."""
        total = col("total")
        observed = least(col("toxic") / col("total"), lit(1.0))
        shares = ((observed, prior), (1 - observed, 1 - prior))
        kl_divergence = sum(coalesce(p * log(p / q), lit(0.0)) for p, q in shares)
        effective_count = total * self.max_evidence / (total + self.max_evidence)
        return prior + (observed - prior) / (
            1 + exp(evidence_threshold - effective_count * kl_divergence)
        )

    def kept(self, share: Column, prior: Column) -> dict[str, Column]:
        """Return an n-gram's discounted count per class for the given toxic share, rescaled to the pooled counts."""
        discounted = col("total") - self.discount
        return {
            "kept_toxic": discounted * share / prior,
            "kept_ordinary": discounted * (1 - share) / (1 - prior),
        }


def _words(block: TextBlock) -> tuple[TextBlock, TokenSpans]:
    """Return the lower-cased block and its word tokens, excluding punctuation."""
    lowercase_block = TextBlock(
        [text.decode(errors="replace").lower().encode() for text in block.texts]
    )
    return lowercase_block, lowercase_block.runs(BARE_WORDS)


def _to_half_keys(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> _HALF_KEY_BITS + 1, _TEXT_BOUNDARY + 1).view(np.int64)


def _extract_bigrams(
    block: TextBlock, words: TokenSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each bigram. A text with ``n`` words has ``n + 1`` bigrams."""
    tokens = np.full(len(words.rows) + len(block) + 1, _TEXT_BOUNDARY)
    tokens[np.arange(len(words.rows)) + words.rows + 1] = _to_half_keys(words.hashes)
    return (
        np.repeat(np.arange(len(block)), block.per_text(words.rows) + 1),
        tokens[:-1] << _HALF_KEY_BITS | tokens[1:],
    )


def _build_stem_link_keys(
    block: TextBlock, words: TokenSpans, stem_bytes: int
) -> np.ndarray:
    """Return a negated ``(stem, word)`` bigram key for each distinct word."""
    stem_hashes = block.hashes(
        words.starts, np.minimum(words.ends, words.starts + stem_bytes)
    )
    return -np.unique(
        _to_half_keys(stem_hashes) << _HALF_KEY_BITS | _to_half_keys(words.hashes)
    )


def _extract_passage_ngrams(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index and key of each bigram and unigram, in order, and each text's first passage index."""
    rows, bigrams = _extract_bigrams(*_words(block))
    lengths = block.per_text(rows)
    passage_counts = -(-lengths // PASSAGE_WORDS)
    passage_offsets = sizes_to_offsets(passage_counts)[:-1]
    passage_ids = (
        passage_offsets[rows]
        + expand_counts(lengths)[1] * passage_counts[rows] // lengths[rows]
    )
    return (
        passage_ids.repeat(2),
        np.column_stack([bigrams, bigrams & _LOW_HALF_MASK]).ravel(),
        passage_offsets,
    )


def _count_bigrams(
    stem_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each bigram's toxic and total document frequencies per block.

    Keys from ``_build_stem_link_keys`` are also emitted, with zero counts.
    """
    for batch in batches:
        is_toxic = pc.not_equal(batch["label"], 0).to_numpy(False)
        row_offset = 0
        for block, words in map(_words, iter_text_blocks(batch["text"], _BLOCK_BYTES)):
            rows, keys = _extract_bigrams(block, words)
            _, first_indices = np.unique(hash_pairs(rows, keys), return_index=True)
            unique_keys, inverse, total_counts = np.unique(
                keys[first_indices], return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[is_toxic[row_offset + rows[first_indices]]],
                minlength=len(unique_keys),
            )
            yield pa.record_batch(
                {"key": unique_keys, "toxic": toxic_counts, "total": total_counts}
            )
            links = _build_stem_link_keys(block, words, stem_bytes)
            yield pa.record_batch(
                {
                    "key": links,
                    "toxic": np.zeros_like(links),
                    "total": np.zeros_like(links),
                }
            )
            row_offset += len(block)


def _count_ngrams(examples_df: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Aggregate continuation counts and stems per word, totals per context, and frequent bigram counts in one table.

    Each bigram adds one to its word's continuation count, split between the classes in proportion to its own counts.
    """
    bigrams_df = (
        examples_df.select("text", "label")
        .mapInArrow(
            partial(_count_bigrams, smoothing.stem_bytes),
            "key long, toxic long, total long",
        )
        .groupBy(col("key").alias("bigram"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    bigram, key, toxic, total = map(col, ("bigram", "key", "toxic", "total"))
    word = F.abs(bigram).bitwiseAND(_LOW_HALF_MASK)
    is_stem_link = bigram < 0
    is_word = ~is_stem_link & (key <= _LOW_HALF_MASK)
    is_rare = total < smoothing.min_documents
    keys = when(is_stem_link, array(word)).otherwise(array(word, bigram - word, bigram))
    return (
        bigrams_df.withColumn("key", explode(keys))
        .filter((key != bigram) | ~is_rare)
        .groupBy("key")
        .agg(
            F.sum(when(is_word, toxic / total).otherwise(toxic)).alias("toxic"),
            F.sum(when(is_word, 1).otherwise(total)).alias("total"),
            F.sum(
                when(is_word, 0).when(is_rare, total).otherwise(smoothing.discount)
            ).alias("reserved"),
            F.max(
                when(is_stem_link, shiftright(-bigram, _HALF_KEY_BITS)).otherwise(0)
            ).alias("stem"),
        )
    )


def _smoothed_toxic_share(prior: float) -> Column:
    """Return ``toxic / total`` smoothed with one pseudo-count at ``prior``, keeping it strictly between 0 and 1."""
    return (col("toxic") + prior) / (col("total") + 1)


def _with_smoothed_class_counts(
    words_df: DataFrame, prior: float, smoothing: Smoothing
) -> DataFrame:
    """Add per-class word counts. A word's toxic share backs off to its stem's, which backs off to the global prior."""
    stems_df = (
        words_df.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .withColumn("toxic", _smoothed_toxic_share(prior) * col("total"))
        .select(
            "stem",
            smoothing.toxic_share(lit(prior), smoothing.word_doubt).alias("expected"),
        )
    )
    share = smoothing.toxic_share(col("expected"), smoothing.word_doubt)
    return salted_join(words_df, stems_df, "stem").withColumns(
        smoothing.kept(share, lit(prior))
    )


def _compute_word_probabilities(
    words_df: DataFrame, smoothing: Smoothing
) -> tuple[DataFrame, dict[str, float], float]:
    """Return ``P_c(word)`` for known words, the out-of-vocabulary probabilities, and the overall toxic share."""
    toxic, total, vocab_size = (
        value or 0
        for value in words_df.agg(F.sum("toxic"), F.sum("total"), count("*")).first()
    )
    toxic_share = (toxic + 0.5) / (total + 1)
    words_df = materialise(
        _with_smoothed_class_counts(words_df, toxic_share, smoothing)
    )
    discounted_totals = words_df.agg(
        *(F.sum(f"kept_{name}").alias(name) for name in CLASSES)
    ).first()

    backoff_mass = smoothing.discount * (vocab_size + 1)
    unknown = {
        name: backoff_mass
        / (total + 1)
        / ((discounted_totals[name] or 0) + backoff_mass)
        for name in CLASSES
    }
    probabilities = [
        (
            (col(f"kept_{name}") * (total + 1) / backoff_mass + col("total"))
            * unknown[name]
        ).alias(f"p_{name}")
        for name in CLASSES
    ]
    return (
        words_df.select("word", col("total").alias("uses"), *probabilities),
        unknown,
        toxic_share,
    )


def _to_backoff_form(
    bigrams_df: DataFrame, words_df: DataFrame, unknown: dict[str, float]
) -> DataFrame:
    """Return each key's per-class log-probability correction and ``uses``, its approximate training frequency.

    Let ``odds`` be a bigram's discounted count divided by its context's backoff mass. A bigram adds
    ``log(1 + odds / P(word))``. A word adds ``log(P(word) / unknown)`` and, as the context of the next word, subtracts
    ``log(1 + sum of its bigrams' odds)``.
    """

    def build_entry(key_column: str, value_fn: Callable[[str], Column]) -> Column:
        values = (value_fn(name).alias(name) for name in CLASSES)
        return struct(col(key_column).alias("key"), col("total").alias("uses"), *values)

    def compute_odds(name: str) -> Column:
        return col(f"kept_{name}") / col("reserved")

    def compute_correction(name: str) -> Column:
        bigram_term = log1p(coalesce(F.sum(name), lit(0.0)))
        word_term = log(F.max(f"p_{name}") / unknown[name]) - bigram_term
        return (
            when(col("key") > _LOW_HALF_MASK, bigram_term)
            .otherwise(word_term)
            .cast("float")
            .alias(name)
        )

    entries = array(
        build_entry("key", lambda name: compute_odds(name) / col(f"p_{name}")),
        build_entry("context", compute_odds),
    )
    return (
        bigrams_df.select(inline(entries))
        .unionByName(
            words_df.withColumnRenamed("word", "key"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(*map(compute_correction, CLASSES), F.sum("uses").alias("uses"))
    )


def _sum_passage_log_likelihoods(
    resident: BroadcastEntries, unknown: dict[str, float], block: TextBlock
) -> pa.Array:
    """Return each text's passages with word counts, partial log-likelihoods and keys ``pending`` a remote lookup."""
    passage_ids, keys, passage_offsets = _extract_passage_ngrams(block)
    corrections, pending = resident.look_up(keys)
    word_counts = np.bincount(passage_ids) / 2
    sums = {
        name: np.bincount(passage_ids, corrections[name]) + word_counts * unknown[name]
        for name in CLASSES
    }
    pending_offsets = sizes_to_offsets(
        np.bincount(passage_ids[pending], minlength=len(word_counts))
    )
    passages = to_struct_array(
        words=word_counts,
        **sums,
        pending=pa.ListArray.from_arrays(pending_offsets, keys[pending]),
    )
    return pa.ListArray.from_arrays(
        np.append(passage_offsets, len(word_counts)), passages
    )


def _apply_pending_corrections(
    texts_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Join the remote corrections and add them to the partial log-likelihoods in ``passages``.

    Generated row ids are materialised so they stay stable across retries. Lookups far outnumber passages, so each
    carries only its passage id through the join and aggregation.
    """
    indexed_df = texts_df.withColumn("text_no", monotonically_increasing_id())
    passages_df = indexed_df.select("text_no", "carried", inline("passages"))
    passages_df = materialise(
        passages_df.withColumn("passage_no", monotonically_increasing_id())
    )
    correction_sums_df = (
        salted_join(
            passages_df.select("passage_no", explode("pending").alias("key")),
            corrections_df,
            "key",
        )
        .groupBy("passage_no")
        .agg(*(F.sum(name).alias(f"found_{name}") for name in CLASSES))
    )
    sums = (
        (col(name) + coalesce(f"found_{name}", lit(0.0))).alias(name)
        for name in CLASSES
    )
    return (
        passages_df.join(correction_sums_df, "passage_no", "left")
        .groupBy("text_no")
        .agg(
            first("carried").alias("carried"),
            collect_list(struct("words", *sums)).alias("passages"),
        )
    )


@dataclass(frozen=True)
class ClassModels:
    """The toxic and ordinary language models in backoff form, where a log-likelihood is a simple sum.

    Each word of a text, and its end marker, contributes the class's ``unknown`` log-probability. Each word and bigram
    with a ``key`` in ``corrections`` also contributes that row's ``toxic`` or ``ordinary`` value.
    """

    corrections: DataFrame
    unknown: dict[str, float]
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES

    @classmethod
    def fit(
        cls, examples_df: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> "ClassModels":
        """Fit both models on rows of ``text`` and ``label``. Each bigram is counted at most once per row."""
        key_columns = {
            "context": shiftright("key", _HALF_KEY_BITS),
            "word": col("key").bitwiseAND(_LOW_HALF_MASK),
        }
        counts_df = materialise(_count_ngrams(examples_df, smoothing)).withColumns(
            key_columns
        )
        words_df, unknown, toxic_share = _compute_word_probabilities(
            counts_df.filter("context = 0"), smoothing
        )
        context_prior = _smoothed_toxic_share(toxic_share).alias("expected")
        contexts_df = counts_df.filter("word = 0").select(
            "context", "reserved", context_prior
        )

        bigrams_df = counts_df.filter("context > 0 AND word > 0").drop(
            "reserved", "stem"
        )
        hot_keys = find_hot_keys(bigrams_df, "context", "word")
        bigrams_df = salted_join(
            salted_join(bigrams_df, words_df, "word", hot=hot_keys),
            contexts_df,
            "context",
            hot=hot_keys,
        )
        share = smoothing.toxic_share(col("expected"), smoothing.bigram_doubt)
        bigrams_df = bigrams_df.withColumns(smoothing.kept(share, col("expected")))
        corrections_df = materialise(_to_backoff_form(bigrams_df, words_df, unknown))
        return cls(
            corrections_df, {name: math.log(value) for name, value in unknown.items()}
        )

    @cached_property
    def tiers(self) -> Tiers:
        """The corrections, split into frequent entries to broadcast and rarer entries to join."""
        return Tiers.split(self.corrections, CLASSES, self.max_broadcast_entries)

    def log_likelihoods(
        self, documents_df: DataFrame, carry: str = "doc_id"
    ) -> DataFrame:
        """Return each row's per-word ``toxic`` and ``ordinary`` log-likelihoods and maximum passage ``margin``.

        The column named by ``carry`` is passed through unchanged.
        """
        passages_udf = text_udf(
            partial(_sum_passage_log_likelihoods, self.tiers.resident, self.unknown),
            _PASSAGES_SCHEMA,
            _BLOCK_BYTES,
        )
        texts_df = documents_df.select(
            col(carry).alias("carried"), passages_udf("text").alias("passages")
        )
        if self.tiers.remote is not None:
            texts_df = _apply_pending_corrections(texts_df, self.tiers.remote)

        def sum_passages(field: str) -> Column:
            return aggregate(
                "passages", lit(0.0), lambda acc, passage: acc + passage[field]
            )

        def compute_margin(passage: Column) -> Column:
            return (passage["toxic"] - passage["ordinary"]) / greatest(
                passage["words"], lit(PASSAGE_WORDS / 2)
            )

        return texts_df.select(
            col("carried").alias(carry),
            *(
                (sum_passages(name) / sum_passages("words")).alias(name)
                for name in CLASSES
            ),
            array_max(transform("passages", compute_margin)).alias("margin"),
        )


@dataclass(frozen=True)
class ToxicityScorer:
    """The two language models and the calibration that converts their margin to a probability."""

    models: ClassModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        smoothing: Smoothing = Smoothing(),
        calibration_sample: TrainingSample = TrainingSample(),
    ) -> "ToxicityScorer":
        """Fit on all documents with a ``label`` (1 for toxic, 0 for ordinary). Duplicate rows are each counted.

        Only the two calibration parameters are fitted on a sample. Without labels, all scores are 0.5.
        """
        models = ClassModels.fit(get_labelled_texts(documents_df, labels_df), smoothing)
        scored_df = models.log_likelihoods(
            calibration_sample.draw(documents_df, labels_df), carry="label"
        )
        sorted_table = scored_df.toArrow().sort_by(
            [("margin", "ascending"), ("label", "ascending")]
        )
        margins = sorted_table["margin"].to_numpy()
        labels = sorted_table["label"].to_numpy()
        if len(set(labels)) == 1:
            return cls(
                models,
                Calibration(0.0, math.log(len(labels) + 1) * (1 if labels[0] else -1)),
            )
        return cls(models, Calibration.fit(margins, labels))

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Score each row independently on its full text, including rows with null or duplicate ids.

        Returns the ``log_likelihoods`` columns plus ``score``, the probability that the text is toxic. A text without
        words is scored on the likelihood of the end marker immediately following the start marker.
        """
        log_odds = self.calibration.log_odds(col("margin"))
        return self.models.log_likelihoods(documents_df).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )
