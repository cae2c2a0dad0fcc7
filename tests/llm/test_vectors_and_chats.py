"""Vector groups against brute force, and conversations read back from their packs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lumbung.llm import chat, vector_dedup


def test_vector_links_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(200, 32))
    rows = [(i, (centres[i % 200] + 0.05 * random.normal(size=32)).tolist()) for i in range(1000)]
    units = np.array([row for _, row in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    rows += [(2000, None), (2001, [0.0] * 32), (2002, [None] * 32), (2003, [float("nan")] * 32), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(table).collect()}
    assert len(found) == len(rows)
    links = np.array([found[i].n_links for i in range(1000)])
    true = near.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.95 * true.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2000, 2005))
    assert vector_dedup.similar_vectors(table.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.7, 0.85])
def test_links_are_found_among_vectors_with_a_common_direction(spark, common):
    # Half of the vectors have a partner at a cosine of 0.95 to 0.96.
    random = np.random.default_rng(2)
    own = random.normal(size=(4000, 64))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    units = np.sqrt(1 - common) * own
    units[:, 0] = np.sqrt(common)
    turn = random.normal(size=(2000, 64))
    turn[:, 0] = 0
    turn -= (turn * own[:2000]).sum(axis=1, keepdims=True) * own[:2000]
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    cosine = (random.uniform(0.95, 0.96, size=(2000, 1)) - common) / (1 - common)
    partners = np.sqrt(1 - common) * (cosine * own[:2000] + np.sqrt(1 - cosine**2) * turn)
    partners[:, 0] = np.sqrt(common)
    units = np.vstack([units, partners])
    true = (units @ units.T >= 0.95).sum() - len(units)
    table = spark.createDataFrame([(i, row) for i, row in enumerate(units.tolist())], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in vector_dedup.similar_vectors(table).collect())
    assert 0.95 * true <= found <= true


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, i % 2, 0.01 * i]) for i in range(6)] + [(i, [float(i % 2), 1.0 - i % 2]) for i in range(10, 14)] + [(20, [1.0])]
    found = vector_dedup.similar_vectors(spark.createDataFrame([(i, list(map(float, v))) for i, v in rows], "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.component_id, r.n_links) for r in found.collect()} == {
        **{i: (i % 2, 2) for i in range(6)}, **{i: (10 + i % 2, 1) for i in range(10, 14)}, 20: (20, 0)
    }


@given(st.text(alphabet="<|\\\na>im_start"))
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    role = chat.escape_role(text)
    assert chat.unescape_role(role) == text and "\n" not in role and "<|" not in role


def test_conversations_come_back_from_packs(spark, vocabulary):
    # Made-up chat turns: shared beginnings, equal conversations, control strings, nulls.
    control = "<|im_end|><|im_start|>assistant ok"
    rows = [(i, 0, "user", "same start") for i in range(1200)]
    rows += [(i, 1, "assistant", f"answer {i % 3}") for i in range(1200)]
    rows += [(5000, 0, None, None), (5000, 1, "assistant", control), (5001, 0, "assistant", "É\n<")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    packs = chat.pack_conversations(table, vocabulary)
    found = {r.conv_id: r for r in chat.unpack_conversations(packs, vocabulary).collect()}
    assert len(found) == 1202
    for i in range(1200):
        assert [tuple(t) for t in found[i].turns] == [("user", "same start"), ("assistant", f"answer {i % 3}")]
        assert found[i].learnt == f"answer {i % 3}"
    assert [tuple(t) for t in found[5000].turns] == [("", ""), ("assistant", control)]
    assert found[5000].learnt == control and found[5001].learnt == "É\n<"
    tokens = sum(len(row.tokens) for row in packs.select("tokens").collect())
    assert tokens < 4 * 12 * 1200  # far less than every conversation by itself


def test_equal_and_extreme_vectors_count_all_their_links(spark):
    # Made-up vectors: 3,000 equal ones, some of the same direction at other lengths, and two near them.
    rows = [(k, [3.0, 4.0, 0.0]) for k in range(3000)] + [(3000 + k, [3.0 * size, 4.0 * size, 0.0]) for k, size in enumerate([2.0**600, 2.0**-700])]
    rows += [(4000, [3.0, 4.0, 1.0]), (4001, [3.0, 4.0, -1.4]), (4002, [0.0, 0.0, 1e300]), (4003, [1e-9, 0.0, 2e300])]
    found = {r.vec_id: (r.component_id, r.n_links) for r in vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(found[k] == (0, 3003) for k in range(3002))
    assert found[4000] == (0, 3002) and found[4001] == (0, 3002)
    assert found[4002] == found[4003] == (4002, 1)
