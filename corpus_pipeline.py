"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from clipgauge.llm.packing import pack
from clipgauge.llm.quality_rules import QualityRules
from clipgauge.llm.queries import (
    load,
    load_labels,
    build_production_mix,
    get_tokenizer_path,
)
from clipgauge.llm.secret_scan import redact_secrets
from clipgauge.llm.simhash import drop_near_duplicates
from clipgauge.sources.reuse import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. The model is fit on ``labels``."""
    return QualityRules.fit(docs, load_labels(spark, sf_dir, "quality")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. ``n_chars`` is updated for any text that changes."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows to each source's target, preserving ids. Null counts as its own source."""
    return build_production_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into sequence segments, each with its token ids and their checksum.

    An upsampled document is packed once per copy; ``doc_position`` distinguishes the copies.
    """
    return pack(docs, get_tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
