"""Top-k search with large, repeated and clustered vectors, line chains of great
length, and near-duplicate keys that many fingerprints share."""

import time

import numpy as np

from patronage.llm.line_quality import _spread, chain_marginals
from patronage.llm.topk_search import build_tree, search_tree, top_inner_products


def test_large_components_and_repeated_ids(spark):
    rng = np.random.default_rng(1)
    rows = {i: [int(x) for x in rng.integers(-50, 50, 4)] for i in range(60)}
    rows |= {100: [64 * 10 ** 9, 1, 0, 0], 101: [-64 * 10 ** 9, 3, 1, 1], 102: [2 ** 53 + 1, 0, 0, 1], 103: [0, 0, 0, 2 ** 62]}
    again = [(5, [99, 99, 99, 99]), (5, rows[5]), (100, rows[100]), (7, rows[7])]
    vectors = spark.createDataFrame([*rows.items(), *again], "id long, vector array<long>")
    rows[5] = min(rows[5], [99, 99, 99, 99])
    found = {}
    for r in top_inner_products(vectors, vectors, 10, vectors_at_once=25, queries_at_once=9).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    clip = lambda x: max(-2 ** 63, min(2 ** 63 - 1, x))
    for q, query in rows.items():
        scores = {i: clip(sum(a * b for a, b in zip(v, query))) for i, v in rows.items() if i != q}
        assert found[q] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]


def test_most_clustered_vectors_are_never_scored():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    centres *= 640 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.rint(np.repeat(centres, 1000, 0) + rng.normal(scale=4, size=(20_000, 32))).astype(np.int64)
    tree = build_tree(np.arange(20_000), vectors)
    scored = [search_tree(tree, tree.vectors.astype(float), vectors[q].astype(float), q, 20)[2] for q in range(0, 20_000, 500)]
    assert np.mean(scored) < 0.25 * 20_000


def test_a_million_lines_take_seconds():
    rng = np.random.default_rng(3)
    odds, steps = rng.normal(size=1_000_000) * 3, np.array([[1.0, -1.0], [-0.5, 1.5]])
    start = time.process_time()
    good, joint = chain_marginals(odds, np.array([999_000, 1000]), steps)
    assert time.process_time() - start < 30
    short, _ = chain_marginals(odds[-1000:], np.array([1000]), steps)  # chains don't touch each other
    assert np.allclose(good[-1000:], short) and np.allclose(joint[1:999_000].sum((1, 2)), 1)
    assert np.allclose(joint[1:999_000, :, 1].sum(1), good[1:999_000])


def test_long_documents_are_fitted_by_stretches():
    assert len(_spread(np.arange(100))) == 100
    some = _spread(np.arange(1_000_000))
    assert len(some) == 960 and some[0] == 0 and some[-1] > 990_000


def test_a_key_of_many_fingerprints_links_like_all_pairs():
    from patronage.llm.simhash_dedup import segment_cuts, spanning_links
    random = np.random.default_rng(5)
    for max_bits in (2, 4, 5):
        cuts = segment_cuts(max_bits)
        for low, high in zip(cuts, cuts[1:]):
            fixed = ((1 << high) - (1 << low)) & ~(1 << low)
            near = [int(centre) for centre in random.integers(0, 2 ** 63, 40) for _ in range(15)]
            near = [v ^ sum(1 << int(b) for b in set(random.integers(0, 64, 4))) for v in near]
            values = np.array(sorted({v & ~fixed for v in near}), np.uint64)
            links = spanning_links(np.full(len(values), low), np.zeros(len(values)), values, max_bits)
            close = np.bitwise_count(values[:, None] ^ values) <= max_bits
            assert len(values) > 300
            assert components(values, *links) == components(values, *(values[i] for i in np.nonzero(close)))


def components(nodes, left, right):
    """The smallest node reachable from each node."""
    smallest = {int(n): int(n) for n in nodes}
    links = list(zip(left.tolist(), right.tolist()))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = low
    return smallest
