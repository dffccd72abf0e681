"""SimHash and embedding groups against brute force."""

import random

import numpy as np
import xxhash

from sitecast.llm import components, embeddings, simhash
from sitecast.llm.storage import stored


def _slow_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, linked):
    """Smallest reachable id of each, by brute force."""
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if best[b] < best[a] and linked(a, b):
                    best[a], changed = best[b], True
    return best


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts += [t + " extra" for t in texts[:6]] + [texts[0].upper(), None, "", " ", "one", "one two", "É x y z\x0bq"]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _slow_print(t) for i, t, _ in rows}
    want = _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.keep_one_per_group(docs.unionByName(docs.limit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_lose_no_link(spark):
    """A chain of fingerprints that share one half: far more under one key than are joined in pairs."""
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(50)}
    while len(prints) < 250:
        prints.add(rng.choice(sorted(prints)[:40]) ^ (1 << rng.randrange(10)) ^ (1 << rng.randrange(10, 20)))
    signed = {i: p - (p >> 63 << 64) for i, p in enumerate(sorted(prints))}
    links = simhash.near_links(spark.createDataFrame([(p, i) for i, p in signed.items()], "print long, id long"))
    found = {r.node: r.component for r in simhash.connected_components(links, "left", "right").collect()}
    far = lambda a, b: ((signed[a] ^ signed[b]) & (2**64 - 1)).bit_count()
    assert {i: found.get(i, i) for i in signed} == _groups(list(signed), lambda a, b: far(a, b) <= 2)


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = []
    for width, count in ((16, 30), (7, 10), (1, 2)):
        for v in rng.normal(size=(count, width)):
            rows += [(len(rows), abs(v).tolist(), 1), (len(rows) + 1, (abs(v) * 2 + 0.001).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(table).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    linked = lambda a, b: a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93
    assert got == {i: sum(linked(i, j) for j in unit) for i in unit} and min(got.values()) > 0


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate((base, base[:20] + rng.normal(scale=0.05, size=(20, 16)), base[:5] * 3, base[:5]))
    rows = [(i, v.tolist(), i % 2 if i < 40 else (i - 40) % 20 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [], 0), (905, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS id", "2 AS cells")
    got = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    linked = lambda a, b: a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    want = _groups(list(unit), linked)
    for i in unit:
        assert got[i].n_links == sum(linked(i, j) for j in unit), i
        assert got[i].component_id == want[i] and got[i].kept == (want[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in odd)
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_index_of_many_cells_finds_nearly_all_links(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(1000, 24))
    vectors = np.concatenate((base, base + rng.normal(scale=0.3, size=base.shape)))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(table, params=embeddings.IndexParams(cell_rows=20)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(want)) and sum(got.values()) >= 0.95 * want.sum() > 1000


def test_index_holds_its_recall_for_vectors_it_has_not_seen():
    rng = np.random.default_rng(7)
    params = embeddings.IndexParams(recall=0.97)
    draw = lambda n: (lambda v: v / np.linalg.norm(v, axis=1)[:, None])(rng.normal(size=(n, 32)))
    index = embeddings.fit_index(draw(5000), 10**7, params)
    mine, noise = draw(2000), draw(2000)
    noise -= (noise * mine).sum(axis=1)[:, None] * mine
    theirs = 0.93 * mine + (1 - 0.93**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1)[:, None]
    a, b = index.nearest_cells(mine, index.visits), index.nearest_cells(theirs, index.visits)
    assert ((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)).mean() >= 0.95


def test_tables_of_ids_are_not_gathered_on_the_driver(spark, monkeypatch):
    plans = []

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", watched)
    monkeypatch.setattr(components, "stored", watched)
    docs = spark.createDataFrame([(i, f"made up text {i // 3}") for i in range(60)], "doc_id long, text string")
    watched(simhash.near_duplicates(docs), "result")
    components.connected_components(spark.range(5).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    assert sum("SortMergeJoin" in plan for plan in plans) >= 4
    assert not any("Broadcast" in plan for plan in plans)


def test_ids_to_drop_are_not_gathered_on_the_driver(spark):
    docs = spark.createDataFrame([(i, f"made up text {i // 3}") for i in range(60)], "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r["text"] for r in kept.collect()) == sorted(f"made up text {i}" for i in range(20))
