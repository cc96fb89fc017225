"""Repeated passages against a plain search for every window (made-up texts)."""

import random

from orderlens.llm import passages

SCHEMA = "doc_id long, text string, id string, phrases int"


def _expected(docs, window):
    seen, out = {}, {}
    for own in sorted({i for i, _ in docs}):
        texts = [(t or "").encode().split() for i, t in docs if i == own]
        new = {}
        for words in texts:
            gone, here = set(), set()
            for s in range(len(words) - window + 1):
                key = tuple(words[s : s + window])
                if key in seen or key in here:
                    gone |= set(range(s, s + window))
                here.add(key)
            new |= dict.fromkeys(here)
            kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
            out.setdefault(own, []).append((len(words), len(gone), kept))
        seen |= new
    return {k: sorted(v) for k, v in out.items()}


def _made_up(seed):
    draw = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)] + ["A", "a", "\x1c", "x,"]
    shared = [draw.choices(words, k=n) for n in (20, 21, 35, 90, 19)]
    docs = []
    for own in draw.sample(range(-50, 5000), 260):
        parts = []
        for _ in range(draw.randint(1, 5)):
            passage = draw.choice(shared)
            cut = draw.randint(0, 8) if draw.random() < 0.4 else 0
            parts += [draw.choices(words, k=draw.randint(0, 30)), passage[cut:] if draw.random() < 0.7 else []]
        docs.append((own, draw.choice(["  ", " ", "\n", "\t "]).join(w for p in parts for w in p)))
    docs += [(6000 + k, docs[k % 3][1]) for k in range(40)]  # whole copies
    docs += [(7000, "so " * 100), (7001, "so " * 45 + "no"), (7002, None), (7003, ""), (7004, " \n "), (7005, "one"), (7005, docs[5][1]), (7005, docs[5][1] + " more")]
    return docs


def test_windows_that_start_earlier_are_removed(spark):
    for seed, run_bytes in ((1, passages.RUN_BYTES), (2, 1500)):
        docs = _made_up(seed)
        frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], SCHEMA).repartition(5)
        got = {}
        for r in passages.remove_repeated_passages(frame, run_bytes=run_bytes).collect():
            got.setdefault(r["doc_id"], []).append((r["n_words"], r["n_removed"], r["text"]))
        assert {k: sorted(v) for k, v in got.items()} == _expected(docs, 20)


def test_rows_without_an_id_come_last(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, "", 0), (None, text + " end", "", 0), (9, "start " + text, "", 0)]
    got = {r["text"]: (r["doc_id"], r["n_removed"]) for r in passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"": (None, 30), "end": (None, 30), "start " + text: (9, 0)}
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
