"""Test splitting a model into a resident tier held in task memory and a remote tier looked up by join."""

import numpy as np
import pytest

from clipgauge.llm import tiers
from clipgauge.llm.tiers import Tiers

SIZE = 5_000


@pytest.fixture(scope="module")
def entries(spark):
    """Return entries with keys 1 to SIZE, values equal to their keys, and decreasing usage counts."""
    return spark.range(1, SIZE + 1).selectExpr(
        "id AS key", "float(id) AS value", f"{SIZE} div id AS uses"
    )


@pytest.mark.parametrize(
    "filter_words, false_alarms",
    [(2**20, 0.02), (1, 1.0)],
    ids=["roomy filter", "full filter"],
)
def test_most_used_entries_are_resident_and_others_are_remote(
    entries, monkeypatch, filter_words, false_alarms
):
    monkeypatch.setattr(tiers, "MAX_FILTER_WORDS", filter_words)
    model = Tiers.split(entries, ["value"], max_resident=200)
    keys = np.arange(1, 2 * SIZE + 1)
    actual, pending = model.resident.look_up(keys)
    num_resident = np.count_nonzero(actual["value"])
    assert 170 <= num_resident <= 200 and list(actual["value"][:num_resident]) == list(
        keys[:num_resident]
    )
    remote_keys = {row.key for row in model.remote.collect()}
    assert (
        remote_keys
        == set(range(num_resident + 1, SIZE + 1))
        == {key for key in keys[pending] if key <= SIZE}
    )
    assert len(pending) - len(remote_keys) <= false_alarms * SIZE


@pytest.mark.parametrize("size", [SIZE, 0])
def test_model_within_resident_limit_has_no_remote_tier(entries, size):
    model = Tiers.split(entries.filter(f"key <= {size}"), ["value"], max_resident=SIZE)
    actual, pending = model.resident.look_up(np.array([SIZE, 7 * SIZE, SIZE]))
    assert (
        model.remote is None
        and not len(pending)
        and list(actual["value"]) == [size, 0, size]
    )
