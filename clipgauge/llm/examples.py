"""Join documents with labels to build training examples.

``labels`` is a table of ``doc_id`` and ``label``. Rows with a null in either column are dropped, and a document
with multiple labels keeps the maximum.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from clipgauge.llm.columns import text_or_empty, uniform_draw
from clipgauge.operators.skew import lookup_join, sparse_join
from clipgauge.sources.reuse import materialise


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty().alias("text"))


def get_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for each labelled document."""
    return sparse_join(_select_texts(documents), _deduplicate_labels(labels), "doc_id")


@dataclass(frozen=True)
class TrainingSample:
    """A deterministic sample of labelled documents that fits in memory on one machine.

    Contains at most ``max_rows`` untruncated texts totalling at most ``max_bytes``; texts larger than a quarter of
    ``max_bytes`` are skipped. If ``balanced``, labels are sampled about equally, subject to available documents.
    """

    max_rows: int = 4_000
    max_bytes: int = 12 * 2**20
    balanced: bool = False

    def draw(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the sampled ``doc_id``, ``label`` and ``text``, with the random sort key ``draw``."""
        labelled = _deduplicate_labels(labels).join(
            documents.select("doc_id").distinct(), "doc_id"
        )
        draw = uniform_draw("doc_id")
        if self.balanced:
            labelled = lookup_join(labelled, labelled.groupBy("label").count(), "label")
            draw *= col("count")
        sampled = (
            labelled.select("doc_id", "label", draw.alias("draw"))
            .orderBy("draw", "doc_id")
            .limit(self.max_rows)
        )
        examples = materialise(
            _select_texts(documents)
            .filter(octet_length("text") <= self.max_bytes // 4)
            .join(broadcast(sampled), "doc_id")
            .groupBy(*sampled.columns)
            .agg(F.max("text").alias("text"))
        )
        sizes = (
            examples.select("draw", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        row_limit = int(
            np.searchsorted(
                np.cumsum(sizes["size"].to_numpy()), self.max_bytes, "right"
            )
        )
        return (
            examples
            if row_limit == len(sizes)
            else examples.filter(col("draw") < sizes["draw"][row_limit].as_py())
        )

    def collect(self, documents: DataFrame, labels: DataFrame) -> pa.Table:
        """Collect the sample as an Arrow table, in an order independent of input partitioning."""
        return (
            self.draw(documents, labels)
            .toArrow()
            .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        )
