"""Whitened components, compared with a full eigenvalue decomposition."""

import numpy as np
import pytest

from objectloom.llm import whitening


def vectors(spark, rows):
    df = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, 0) for i, v in rows], "vec_id long, embedding array<double>, n long, x long")
    return df.repartition(3)


def by_hand(rows, k, scale, offset):
    x = np.floor(np.array(rows) * scale).astype(int) + offset
    fit = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov((fit - offset).T, bias=True))
    order = np.argsort(-values)[:k]
    values_k, components = values[order], components[:, order]
    white = (x - fit.mean(0)) @ components / np.sqrt(values_k)
    deviation = [sum((len(fit) * int(v) - int(s)) ** 2 for v, s in zip(row, fit.sum(0))) for row in x]
    return len(fit), deviation, white, values_k / values.sum()


@pytest.mark.parametrize("width, k", [(12, 16), (70, 4)])
def test_same_as_a_full_decomposition(spark, width, k):
    rng = np.random.default_rng(width)
    rows = rng.standard_normal((400, width)) * np.linspace(3, 1, width) + 5
    rows[300:] = rows[0]  # a hundred copies of one vector count once
    n, deviation, white, explained = by_hand(rows, k, 64, 1_000_000)
    found = whitening.whitened_components(vectors(spark, enumerate(rows)), k=k, offset=1_000_000).collect()
    assert len(found) == 400 * min(k, width)
    signs = {}
    for r in found:
        i, c = r["vec_id"], r["component"] - 1
        assert (r["n"], r["deviation"]) == (n, deviation[i])
        assert r["explained"] == pytest.approx(explained[c], rel=1e-9)
        assert r["identity_error"] < 1e-9
        if abs(white[i, c]) > 0.1:
            sign = signs.setdefault(c, np.sign(r["whitened"] * white[i, c]))
            assert r["whitened"] == pytest.approx(sign * white[i, c], abs=1e-7)


def test_odd_vectors_and_vectors_without_variance(spark):
    odd = [(1, None), (2, []), (3, [1, None]), (4, [float("nan"), 1]), (5, [float("inf"), 1])]
    assert whitening.whitened_components(vectors(spark, odd)).collect() == []
    assert whitening.whitened_components(vectors(spark, [*odd, (6, [1, 2]), (7, [1, 2])])).collect() == []
    # Both vectors lie on one line, so there is one component; the short one is filled up with a zero.
    found = whitening.whitened_components(vectors(spark, [*odd, (6, [1, 0]), (7, [3]), (8, [3, 0])])).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], round(abs(r["whitened"]), 9), round(r["explained"], 9)) for r in found) == [
        (6, 1, 2, 1, 1), (7, 1, 2, 1, 1), (8, 1, 2, 1, 1)
    ]


def test_rows_that_share_an_id_or_have_none_are_all_answered(spark):
    rows = [(1, [1, 0]), (1, [3, 0]), (None, [3, 0]), (None, None)]
    found = whitening.whitened_components(vectors(spark, rows)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"], r["deviation"]) for r in found) == [(0, 1, 2, 128**2), (1, 1, 2, 128**2), (1, 1, 2, 128**2)]
    assert len({round(r["whitened"], 9) for r in found}) == 2
