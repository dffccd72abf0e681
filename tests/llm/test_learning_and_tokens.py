"""Quality model on held-out texts, mixture marginals, chat repair and sampled segmentations."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np

from sitecast.llm import chat, mixing, quality_model, segmentation


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["an", "to", "re", "li", "mo", "es"], k=3))
    good = [" ".join(word() for _ in range(60)) for _ in range(150)]
    bad = [" ".join(word().upper() + "!!" for _ in range(60)) if i % 2 else " ".join([word()] * 60) for i in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0)], "doc_id long, text string, quality int")
    model = quality_model.fit_quality(spark, table, table.filter("doc_id % 3 > 0"))
    score = quality_model.score_column(spark, model)
    got = {r.doc_id: r.s for r in table.select("doc_id", score("text").alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, q in rows if i % 3 == 0)
    assert got[900] == got[901] == 0.0
    assert quality_model.fit_quality(spark, table.limit(0), table.limit(0)).score("any text") == 0.5


def test_mixture_meets_its_marginals(spark):
    rows = [(i, "word " * 20, "en" if i % 10 else None, f"s{int(i % 7 == 0)}") for i in range(2000)] + [(5000, None, "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    report = mixing.mixture_report(docs).toPandas()
    assert len(report) == 2001 and report.probability.between(0, 1).all()
    wanted = report.tokens * report.probability
    assert abs(wanted.sum() / report.tokens.sum() - 0.7) < 0.02
    source = wanted.groupby(report.source).sum()
    have = report.tokens.groupby(report.source).sum()
    assert source["s1"] / have["s1"] > source["s0"] / have["s0"]
    assert abs(report[report.sampled].tokens.sum() / wanted.sum() - 1) < 0.1
    assert mixing.sample_mixture(docs).columns == docs.columns
    assert mixing.mixture_report(docs.limit(0)).count() == 0


def test_chat_repair_is_cheapest():
    repair, rng = chat.Repair(), random.Random(1)

    def least(roles, state):
        if not roles:
            return chat._ending(state, repair)[0]
        return min(m.cost + least(roles[1:], m.role) for m in chat.moves(state, roles[0], repair))

    for _ in range(100):
        roles = rng.choices(["system", "user", "assistant", None, "tool"], k=rng.randint(1, 5))
        chosen = chat.best_moves(roles, {"start": 0.0}, None, repair)
        assert sum(m.cost for m in chosen) + chat._ending(chosen[-1].role, repair)[0] == least(roles, "start")


def test_chat_is_the_same_however_it_is_dealt(spark):
    # Made-up turns, one conversation much longer than the rest.
    rng = random.Random(2)
    rows = [(7, t, rng.choice(["user", "assistant", "system", None]), f"t{t}") for t in range(300)]
    rows += [(1, 0, "user", "hi <|im_end|>"), (1, 1, "user", None), (None, None, "assistant", "x"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place")
    results, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for tasks in ("1", "6"):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        frame = chat.repair_chats(turns).toPandas().sort_values("place")
        results.append(frame.groupby("conv_id", dropna=False).rendered.agg("".join).tolist())
        assert len(frame) == len(rows)
    repaired = chat.repair_chats(turns)
    rows_of = lambda frame: sorted(map(repr, frame.collect()))
    assert rows_of(repaired.coalesce(1)) == rows_of(repaired)
    assert rows_of(repaired.limit(0).unionByName(repaired)) == rows_of(repaired) == rows_of(spark.createDataFrame([], repaired.schema).union(repaired))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert results[0][0] == "<|im_start|>user\nhi < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chat.repair_chats(turns.limit(0)).count() == 0


def _vocabulary():
    return segmentation.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.3)


def test_samples_follow_the_lattice():
    """First and second draws of a short word against all its segmentations."""
    v = _vocabulary()
    piece = {t.decode(): i for i, t in enumerate(v.texts) if i > 258}

    def ways(text):
        return [[]] if not text else [[piece[text[:n]], *w] for n in range(1, len(text) + 1) if text[:n] in piece for w in ways(text[n:])]

    p = {tuple(w): np.exp(v.score[w].sum()) for w in ways(" cats")}
    p = {w: x / sum(p.values()) for w, x in p.items()}
    n = 6000
    drawn = segmentation.sample_segmentations(["cats"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), 2, v)
    first, second = (Counter(tuple(x[j][0].tolist()) for x in drawn) for j in (0, 1))
    for w in sorted(p, key=p.get)[-4:]:
        assert abs(first[w] / n - p[w]) < 0.03
        assert abs(second[w] / n - sum(p[a] * p[w] / (1 - p[a]) for a in p if a != w)) < 0.03
    assert all(not np.array_equal(a[0], b[0]) for a, b in drawn)


def test_every_text_decodes_exactly(spark):
    texts = [None, "", " ", "  a  b ", "▁x \x00 \n\t😀é 漢字 龘", " " * 50, "x" * 3000, "plain words here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS seed")
    rows = segmentation.encode_samples(docs, k=3).toPandas()
    assert rows.exact.all() and set(rows.doc_id) == set(range(len(texts)))
    assert (rows.log_inclusion <= 1e-9).all() and (rows.n_tokens == rows.tokens.map(len)).all()
    again = segmentation.encode_samples(docs.repartition(3), k=3).toPandas()
    key = lambda f: sorted((r.doc_id, r.sample, tuple(r.tokens)) for r in f.itertuples())
    assert key(rows) == key(again)
    assert segmentation.encode_samples(docs.limit(0)).count() == 0


def test_sampling_a_chunk_takes_little_memory():
    rng, v = random.Random(3), _vocabulary()
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=6))
    texts = [" ".join(word() for _ in range(140)) for _ in range(segmentation.CHUNK_CHARS // 979 + 1)]
    tracemalloc.start()
    try:
        segmentation.sample_segmentations(texts, np.arange(len(texts), dtype=np.uint64), 2, v)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_words_are_not_cut_between_blocks(monkeypatch):
    text = " ".join(f"word{i}" for i in range(400))
    params = quality_model.TrainingParams()
    whole = np.sort(np.concatenate(list(quality_model.subword_buckets(text, params))))
    monkeypatch.setattr(quality_model, "BLOCK_CHARS", 100)
    assert (np.sort(np.concatenate(list(quality_model.subword_buckets(text, params)))) == whole).all()
