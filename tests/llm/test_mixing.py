from fractions import Fraction

import numpy as np
import pytest

from salesmart.llm import mixing


@pytest.mark.parametrize("weights", [[1, 1, 1], [0.5, 0.3, 0.15, 0.049, 0.001], [2**0.5, 3**0.5, 0.01, 7], [*range(1, 3000)]])
def test_each_source_stays_within_a_block_of_its_exact_share(weights):
    slots = 200_000
    share = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    blocks = np.array([int(slots * s) + 2 for s in share])
    order = mixing.schedule(blocks, np.array(weights, float))[:slots]
    assert len(order) == slots
    for i, s in enumerate(share):
        mine = np.flatnonzero(order == i)
        for k, slot in [*enumerate(mine.tolist())][:: max(1, len(mine) // 500)]:
            assert abs(k - slot * s) < 1 and abs(k + 1 - (slot + 1) * s) < 1


def test_sources_that_run_out_leave_their_slots_to_the_others():
    order = mixing.schedule(np.array([1000, 10, 0, 1000]), np.array([2.0, 1.0, 5.0, 1.0]))
    assert np.bincount(order).tolist() == [1000, 10, 0, 1000]
    assert abs((order[100:1000] == 0).sum() - 600) <= 2
    starts, first = mixing.block_starts(np.array([7, 0, 3]), np.array([1.0, 1.0, 1.0]), 4)
    places = sorted((int(starts[first[i] + k // 4]) + k % 4) for i, n in ((0, 7), (2, 3)) for k in range(n))
    assert places == list(range(10))


def test_every_row_has_a_place_and_prefixes_follow_the_weights(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' when id % 100 = 9 then null else 'c' end as source",
        "'x' as position",
    )
    out = mixing.mix(docs.union(docs.where("doc_id = 3")), {"a": 1, "b": 1, "zero": 0}, rest=2, block=4)
    rows = sorted((r.position, r.doc_id, r.source) for r in out.collect())
    assert [r[0] for r in rows] == list(range(3001))
    assert sorted(r[1] for r in rows) == sorted([*range(3000), 3])
    for end in range(40, 600, 40):
        held = [r[2] for r in rows[:end]]
        assert abs(held.count("a") - end / 4) < 4 and abs(held.count("b") - end / 4) < 4
    assert mixing.mix(docs.limit(0), {}).count() == 0
    assert sorted(r.position for r in mixing.mix(docs, {}).collect()) == list(range(3000))


def test_tempered_weights_lift_small_sources(spark):
    docs = spark.createDataFrame([("a",)] * 16 + [(None,)] * 4, "source string")
    assert mixing.tempered_weights(docs) == {"a": 4.0, None: 2.0}
