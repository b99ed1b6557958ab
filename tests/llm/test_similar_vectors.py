"""Cap filters find the same links as comparing all vectors."""

import numpy as np
import pytest

from routecast.llm.cap_filters import codewords_for, exceeding_filters, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def brute_force(rows, threshold=0.98):
    """(links, smallest reachable id) of every row by comparing all pairs."""
    usable = {
        i: np.array(v, dtype=float)
        for i, v, label, _ in rows
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v)
    }
    label = {i: g for i, _, g, _ in rows}
    near = {i: set() for i, *_ in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a < b and label[a] == label[b] and len(x) == len(y):
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    near[a].add(b)
                    near[b].add(a)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("block_rows", [2000, 20])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    rows, centres = [], rng.normal(size=(6, 32))
    for i in range(240):
        # Groups around six centres, some spread wide enough to form chains, and vectors on their own.
        v = centres[i % 6] + rng.normal(size=32) * (0.1 + 0.05 * (i % 3)) if i % 4 else rng.normal(size=32)
        rows.append((i, [float(np.float32(x)) for x in v], i % 2, "x"))
    rows += [(1000 + i, rows[1][1], 1, "copy") for i in range(5)]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_without_direction_or_label_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [float("nan"), 2.0, 3.0], [float("inf"), 2.0, 3.0], [1.0, 2.0]]
    rows = [(1, good, 5, None), (2, good, 5, None), (3, good, None, None), (4, good, 6, None)]
    rows += [(10 + i, v, 5, None) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop(1) == got.pop(2) == (1, 1)
    assert all(value == (0, i) for i, value in got.items()) and len(got) == 9


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_vectors_under_one_id_are_counted_apart(spark):
    near, far, alone = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, near, 0, None), (2, near, 0, None), (3, near, 0, None), (1, far, 0, None), (5, far, 0, None), (2, alone, 0, None), (None, alone, 0, None)]
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(0, 1, 2), (1, 1, 1), (1, 2, 1), (2, 1, 2), (2, 2, 1), (3, 2, 1), (5, 1, 1)]


@pytest.mark.parametrize("rows", [0, 8_000, 100_000, 500_000])
def test_larger_tables_get_finer_filters_that_miss_no_pair(rows):
    codewords = codewords_for(rows)
    assert codewords**2 >= 2 * rows
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(rng.normal(size=(300, 64)))
    aside = rng.normal(size=(300, 64))
    aside = unit(aside - (first * aside).sum(axis=1, keepdims=True) * first)
    second = 0.98 * first + np.sqrt(1 - 0.98**2) * aside
    passed = [set(zip(*map(np.ndarray.tolist, exceeding_filters(x, 4, codewords, 0.03)))) for x in (first, second)]
    assert {row for row, _ in passed[0] & passed[1]} == set(range(300))
