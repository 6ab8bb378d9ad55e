"""Queries that run each operator with its production settings.

They read from a data directory containing the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from clipgauge.llm.language_id import LanguageIdentifier
from clipgauge.llm.mixing import Mix, assign_cyclic_weights
from clipgauge.llm.packing import pack
from clipgauge.llm.quality_classifier import QualityClassifier
from clipgauge.llm.quality_rules import QualityRules
from clipgauge.llm.secret_scan import BASE_RULES, find_secrets
from clipgauge.llm.simhash import find_near_duplicate_groups
from clipgauge.llm.top_k_search import quantise, top_k_inner_products
from clipgauge.llm.toxicity import ToxicityScorer
from clipgauge.llm.warc_reader import resolve_archived_pages, read_warc
from clipgauge.llm.warc_writer import write_warc
from clipgauge.sources.folders import require_inputs, new_scratch_path
from clipgauge.sources.tables import table_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_NAME = "byte_bpe_50k.json"
QUERY_ID_DIVISOR = 100


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    path = table_path(data_dir, table)
    require_inputs(spark, path)
    return spark.read.parquet(path)


def load_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the ``labels`` table, aliased to ``label`` for training."""
    return load(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_production_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return Mix.plan(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE),
        MIX_BUDGET_SHARE,
        MAX_EPOCHS,
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the production mix, with its source's size and target."""
    return build_production_mix(load(spark, data_dir, "documents")).report()


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the model."""
    documents = load(spark, data_dir, "documents")
    rules = QualityRules.fit(documents, load_labels(spark, data_dir, "quality"))
    return documents.select("doc_id", rules.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A fifth of the labels are held out from training."""
    documents = load(spark, data_dir, "documents")
    held_out = _is_held_out(0, folds=5)
    scorer = ToxicityScorer.fit(
        documents, load_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(scorer.score(documents).select("doc_id", held_out, "score"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    documents = load(spark, data_dir, "documents")
    held_out = _is_held_out(1, folds=3)
    identifier = LanguageIdentifier.fit(
        documents, documents.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    predictions = documents.select(
        "doc_id", held_out, identifier.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 of all embeddings by quantised inner product."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), vectors
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of base rule matches, and all matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out from training."""
    documents = load(spark, data_dir, "documents")
    held_out = _is_held_out(1, folds=3)
    classifier = QualityClassifier.fit(
        documents, load_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(
        documents.select("doc_id", held_out, classifier.score().alias("score"))
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment's position and a checksum of its token ids."""
    segments = pack(load(spark, data_dir, "documents"), get_tokenizer_path())
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives to the shared scratch directory, then read back each page's metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), warc_dir)
    pages = resolve_archived_pages(read_warc(spark, warc_dir), with_payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
