"""Corpus operators that relate rows: near duplicates, neighbours, pieces, packing, chats (made-up rows)."""

import os
import random
import zlib

import numpy as np

from orderlens.llm import chats, components, near_duplicates, neighbours, packing, segmentation, stretches


def _shingles(text, size):
    split = (text or "").lower().split()
    return frozenset(tuple(split[i : i + size]) for i in range(max(1, len(split) - size + 1))) if split else frozenset()


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(6):
        base = random.choices(words, k=120)
        for _ in range(25):  # near copies around the threshold, some of them copies of copies
            copy = list(base)
            for _ in range(random.randint(0, 8)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
            if random.random() < 0.3:
                base = copy
    texts += ["", None, "  ", "one", "One", "one two", texts[0], texts[0].upper(), "long " + " ".join(words * 60)]
    ids = random.sample(range(1000), len(texts))
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, node long"), shingle_words=3, percent=85).collect()}
    sets = [_shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for i, own in enumerate(ids):
        want = min(ids[j] for j in range(len(ids)) if group[j] == group[i])
        assert (got[own]["n_shingles"], got[own]["component_id"], got[own]["kept"]) == (len(sets[i]), want, want == own)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, None)], schema)).collect()
    assert sorted(((r["doc_id"] or 0), r["component_id"], r["kept"]) for r in rows if r["n_shingles"]) == [(0, 4, False), (4, 4, True), (4, 4, True)]


def test_components_of_paths_and_cycles(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    roots = {r["vertex"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_neighbours_reach_their_recall_and_order_ties(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 24))
    vectors[200:260] = vectors[100]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (None, [1.0] * 24)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 100 = 0").toPandas()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 150 and set(found["query_id"]) == set(range(0, 1500, 100))
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == list(range(200, 210))
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>"), "id = 0").count() == 0


ODD_TEXTS = ["", None, " ", "a  b", " a b\n c", "  x y", "don't we'll 12 34é ß", "日本 語 テ　 a", "\x1c a \x1c b", "▁ and ﷐", "x" * 3000, "the end. " * 900]


def test_pieces_spell_the_text_and_alternatives_are_the_best(spark):
    model = segmentation.piece_model_path()
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string")
    encoded = segmentation.encode_documents(docs, model, 4).select("id", "text", "segmentation.*")
    for r in segmentation.decode_documents(encoded, model, "ids").collect():
        assert r["decoded"] == (r["text"] or "")
        if r["text"] and len(r["text"]) < 40:
            whole = segmentation.piece_lattice(model)[0].best(" " + r["text"], 4)
            assert np.allclose([b["score"] for b in r["best"]], [score for score, _ in whole], atol=1e-3)


def test_packing_loses_nothing_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(2)
    texts = ODD_TEXTS + [" ".join(random.choices(["some", "words", "x,", "ende"], k=random.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = packing.pack_documents(docs, packing.vocabulary_path(), capacity=64).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        for start, length, crc in own[["start", "length", "ids_crc32"]].itertuples(index=False):
            assert zlib.crc32(ids[start : start + length].tobytes()) == crc
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.02 * -(-rows["length"].sum() // 64) + 1


def test_added_tokens_in_a_text_are_one_id():
    import pyarrow as pa
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(4)
    parts = ["<|endoftext|>", "<|endoftext|>", " ", "  ", "\n", "a", " b", "<|endof", "text|>", "é", "<|", "12"]
    texts = ["a <|endoftext|> b", "a  <|endoftext|>  b", *("".join(random.choices(parts, k=random.randint(1, 12))) for _ in range(3000))]
    for text, got in zip(texts, packing.token_ids(packing.vocabulary_path())(pa.array(texts)), strict=True):
        assert got.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert 50256 in tokenizer.encode(texts[0], add_special_tokens=False).ids


def test_stretches_may_be_forgotten_at_any_time(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(stretches, "KNOWN_STRETCHES", 0)
    table = stretches.StretchIds(lambda s: ([ord(c) for c in s], ()), lambda data: np.flatnonzero(data == 0x20))
    for _ in range(2):
        assert ["".join(map(chr, t.ids)) for t in table(pa.array(["ab cd", "", "cd ab cd"]))] == ["ab cd", "", "cd ab cd"]


def test_chats_keep_the_longest_snapshot(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "<|im_end|>")]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "Hi"), ("assistant", "Hello!")], 6: talk[1:2]}
    rows = [(c, t, role, text, 0) for c, turns in logs.items() for t, (role, text) in enumerate(turns)] * 2 + [(None, 0, "user", "lost", 0)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = {r["conv_id"]: r for r in chats.format_chats(conversations).collect()}
    assert got.keys() == {3, 5, 6} and got[3]["n_turns"] == 4
    assert got[5]["text"] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello!<|im_end|>\n"
    assert got[3]["text"].count("<|im_end|>") == 4
    parts = chats.format_chats(conversations, part_turns=2).where("conv_id = 3").orderBy("part").collect()
    assert [r["part"] for r in parts] == [0, 1] and "".join(r["text"] for r in parts) == got[3]["text"]
