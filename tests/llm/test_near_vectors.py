"""Near-duplicate vectors against all pairs compared with numpy."""

from __future__ import annotations

import numpy as np

from roadlake.llm.near_vectors import near_vectors, passes_needed

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, turn int"


def build(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = []
    for i in range(600):
        v = centres[i % 40] if i % 3 else centres[0]  # one large group
        rows.append((i, [float(np.float32(x)) for x in v + 0.15 * rng.standard_normal(16)], int(i % 2)))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(build(spark, rows), cosine=0.93).collect()}
    unit = np.array([v for _, v, _ in rows[:600]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in rows[:600]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(600)
    while True:
        low = np.minimum(group, np.where(linked, group, 600).min(1))
        if (low == group).all():
            break
        group = low
    assert {i: found[i] for i in range(600)} == {i: (int(linked[i].sum()), int(group[i])) for i in range(600)}
    assert all(found[i] == (0, i) for i in [*range(1000, 1007), 2000])


def test_pairs_in_a_dense_group_are_found(spark):
    rng = np.random.default_rng(2)
    group = rng.standard_normal(64) + 0.4 * rng.standard_normal((9_000, 64))  # cosines of about 0.85
    group[6_000:] = group[:3_000] + 0.2 * rng.standard_normal((3_000, 64))  # each with one partner at about 0.98
    group = group.astype(np.float32).astype(float)
    unit = group / np.linalg.norm(group, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    found = {r.vec_id: r.n_links for r in near_vectors(build(spark, [(i, v, 0) for i, v in enumerate(group.tolist())]), cosine=0.93).collect()}
    assert found == dict(enumerate(links.tolist()))


def test_empty_table(spark):
    assert near_vectors(build(spark, [])).collect() == []


def test_more_vectors_need_more_passes():
    assert passes_needed(10, 0.93) == 1 < passes_needed(10_000, 0.93) < passes_needed(10**9, 0.93)
