"""The similarity join against brute force, and the mix against its targets."""

from itertools import combinations

import numpy as np

from marketlens.llm import mixing, similar_sets
from tests.llm.corpora import docs, odd_rows, prose


def _shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t, _ in rows}
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def test_join_matches_brute_force(spark, monkeypatch):
    rows = [row for row in odd_rows() if row[0] != 12]
    for family in range(4):
        words = prose(50 + family, 120).split()
        for copy in range(25):
            changed = list(words)
            for place in range(copy % 4):
                changed[(7 * copy + 31 * place) % 120] = f"x{copy}"
            rows.append((100 + 100 * family + copy, " ".join(changed), "a"))
    expected = _expected(rows)
    for small_group, tile in ((500, 500), (5, 8)):
        monkeypatch.setattr(similar_sets, "SMALL_GROUP", small_group)
        monkeypatch.setattr(similar_sets, "TILE", tile)
        found = {r.doc_id: (r.class_id, r.n_links) for r in similar_sets.join_similar(docs(spark, rows)).collect()}
        assert found == expected


def test_pairs_in_groups_that_take_many_splits_are_found(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SMALL_GROUP", 2)
    common, rows = prose(1, 70), []
    for pair in range(300):
        own = prose(1000 + pair, 53)
        rows += [(2 * pair + side, f"{common} {own} {prose(5000 + 2 * pair + side, 14)}", "a") for side in (0, 1)]
    found = similar_sets.join_similar(docs(spark, rows)).filter("n_links = 1 and class_id = doc_id - doc_id % 2")
    assert found.count() >= 2 * 299


def test_near_copies_leave_their_group_whatever_its_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SMALL_GROUP", 20)
    words, rows, further = prose(7, 200).split(), [], []
    for copy in range(100):
        changed = list(words)
        for place in range(copy % 4 if copy else 8):  # the first one is far from most others
            changed[(7 * copy + 23 * place) % 200] = f"x{copy}"
        rows.append((copy, " ".join(changed), "a"))
    monkeypatch.setattr(similar_sets, "further_runs", lambda *asked: further.append(asked) or 0)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_sets.join_similar(docs(spark, rows)).collect()}
    assert found == _expected(rows)
    assert not further


def test_one_of_equal_rows_stays(spark):
    rows = [(1, prose(1, 40), "a"), (1, prose(1, 40), "a"), (2, prose(1, 40), "a"), (3, prose(3, 40), "b")]
    kept = similar_sets.keep_one_of_each(docs(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == docs(spark, []).columns


def test_join_of_an_empty_table(spark):
    assert similar_sets.join_similar(docs(spark, [])).count() == 0


def test_pairs_settle_and_keep_the_sum():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 50):
        size, part = rng.integers(1, 500, n), rng.random(n)
        settled = mixing.settle(part, size, np.random.default_rng(n), last=False)
        assert np.isclose((settled * size).sum(), (part * size).sum())
        assert ((settled > 0) & (settled < 1)).sum() <= 1
    kept = [mixing.settle(np.array([0.3, 0.6, 0.5]), np.array([5, 9, 2]), np.random.default_rng(s), True) for s in range(4000)]
    assert np.allclose(np.mean(kept, axis=0), [0.3, 0.6, 0.5], atol=0.04)


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 20)
    rows = odd_rows() + [(1000 + i, prose(i, 5 + i % 60), "abc"[i % 3]) for i in range(600)]
    sizes = mixing.document_sizes(docs(spark, rows).filter("doc_id <> 12"))
    mixed = mixing.choose_copies(sizes, mixing.repeating_weights(sizes)).toPandas()
    again = mixing.choose_copies(sizes.orderBy("size"), mixing.repeating_weights(sizes)).toPandas()
    order = ["doc_id", "size"]
    assert (mixed.sort_values(order).copies.to_numpy() == again.sort_values(order).copies.to_numpy()).all()
    assert len(mixed) == len(rows) - 2 and mixed.copies.max() <= 3
    mixed["taken"] = mixed.copies * mixed["size"]
    for _, source in mixed.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) < source["size"].max() + 1
        assert source.target.iloc[0] <= 3 * source.source_size.iloc[0] + 1e-6


def test_mix_of_an_empty_table(spark):
    empty = docs(spark, [])
    assert mixing.mix_documents(empty, mixing.repeating_weights(empty)).columns == empty.columns
