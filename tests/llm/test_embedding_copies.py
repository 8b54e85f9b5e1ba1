"""Near-duplicate embeddings against all cosines."""

import numpy as np
import pytest

from tokenlake.llm import embedding_copies

DDL = "vec_id bigint, embedding array<double>, id string, n_links string, code string, k1 int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups around a centre at many distances, exact and scaled copies, unusable ones."""
    rng = np.random.default_rng(5)
    out = []
    for spread in (0.0, 0.05, 0.1, 0.2, 0.25, 0.3):
        centre = rng.normal(size=24)
        out += [(centre + spread * rng.normal(size=24)).tolist() for _ in range(25)]
    out += [[3 * x for x in out[0]], [-x for x in out[0]], [1e200 * x for x in out[30]]]
    out += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    return out


def expected_links(ids, vectors, limit=0.95):
    unit = []
    for v in vectors:
        usable = v and None not in v and np.isfinite(v).all() and any(v)
        v = np.array(v if usable else [np.nan], float)
        v = v / np.abs(v).max()
        unit.append(v / np.linalg.norm(v))
    linked = np.array([[len(a) == len(b) and a @ b >= limit for b in unit] for a in unit])
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(ids))])
    return sorted((i, int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), component))


def rows(spark, ids, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x", 1) for i, v in zip(ids, vectors)], DDL).repartition(5)


@pytest.mark.parametrize("part_rows", [embedding_copies.PART_ROWS, 3])
def test_links_equal_all_cosines(spark, vectors, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_copies, "PART_ROWS", part_rows)
    ids = [7 * i % 1009 for i in range(len(vectors))]
    got = embedding_copies.link_vectors(rows(spark, ids, vectors))
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == expected_links(ids, vectors)


def test_repeated_rows_count_as_further_vectors(spark, vectors):
    ids, some = [1, 1, 2, 3, 3], [vectors[0], vectors[0], vectors[0], None, None]
    got = embedding_copies.link_vectors(rows(spark, ids, some)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)]


def test_empty_table(spark):
    assert embedding_copies.link_vectors(rows(spark, [], [])).count() == 0


def test_most_pairs_at_the_limit_are_found():
    """Two vectors with a cosine of just 0.95 share a cell nearly always, however many cells there are."""
    rng = np.random.default_rng(6)
    one = embedding_copies.of_length_one(rng.normal(size=(2000, 64)))
    aside = rng.normal(size=one.shape)
    aside = embedding_copies.of_length_one(aside - (aside * one).sum(axis=1)[:, None] * one)
    two = 0.95 * one + np.sqrt(1 - 0.95**2) * aside
    for cells in (50, 500, 5000):
        near = [v @ embedding_copies.directions(64, cells) for v in (one, two)]
        home = [n.argmax(axis=1) for n in near]
        higher = np.where(home[0] > home[1], 0, 1)
        place = np.arange(len(one))
        own, lower = np.stack(near)[higher, place], np.minimum(*home)
        assert (own[place, lower] >= own.max(axis=1) - embedding_copies.REACH).mean() > 0.95


def test_error_bound_of_codes_holds():
    rng = np.random.default_rng(7)
    unit = embedding_copies.of_length_one(rng.normal(size=(200, 40)))
    code = embedding_copies.encode(unit, embedding_copies.rotation(40))
    whole = code["code"] * code["length"][:, None].astype(float)
    off = code["off"]
    assert (np.abs(whole @ whole.T - unit @ unit.T) <= off[:, None] + (1 + off[:, None]) * off + 1e-5).all()
