import pytest
from pyspark.sql.functions import col

from quotemart.llm import frames
from quotemart.llm.frames import IdSet
from quotemart.sources.inputs import literal_rows
from tests.builders import to_sorted_tuples


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_id_set_is_exact_at_bitmask_and_int64_boundaries(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", broadcast_ids)
    members = [-(2**63), -65, -1, 0, 31, 63, 64, 2**63 - 1]
    non_members = [1 - 2**63, -64, -2, 1, 32, 65, 127, 2**63 - 2, None]
    id_set = IdSet(literal_rows(spark, [(x,) for x in [*members, 63, None]], "id long"))
    df = literal_rows(
        spark, [(x, x) for x in members + non_members], "id long, _mask long"
    )
    assert id_set.is_broadcast == bool(broadcast_ids)
    assert to_sorted_tuples(id_set.pick_from(df, col("id"))) == list(
        zip(members, members)
    )
    assert to_sorted_tuples(id_set.remove_from(df, col("id"))) == list(
        zip(non_members, non_members)
    )


def test_broadcast_threshold_counts_bitmasks_rather_than_ids(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 100)
    assert IdSet(spark.range(6400)).is_broadcast
    assert not IdSet(spark.range(6401)).is_broadcast
