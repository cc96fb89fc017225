"""Collocations against plain counting (made-up texts)."""

import random
import re
from collections import Counter, defaultdict

from orderlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, words int, phrase string"


def _expected(rows, top, at_least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        around = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * around[p] < 80 * a or not around[p]:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_collocations_equal_plain_counts(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "Ü", "ü", "a-b", "\x1c", "x y", *(f"w{i}" for i in range(60))]
    phrases = [["new", "york", "city"], ["in", "spite", "of", "it"], ["per", "cent"], ["so", "so", "so", "so", "so"]]
    rows = []
    for i in range(900):
        said = []
        for _ in range(draw.randint(0, 25)):
            said += draw.choice(phrases) if draw.random() < 0.3 else [draw.choice(words)]
            if draw.random() < 0.1:
                said.append(draw.choice([".", ",", "\n", "!", "?:", "\r\n"]))
        rows.append((i, draw.choice([" ", "  ", "\t"]).join(said), draw.choice(["en", "en", "de", None])))
    rows += [(None, None, "en"), (5000, "", "fr"), (5000, " . ", "fr"), rows[3], rows[3]]
    frame = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA).repartition(4)
    for top, at_least in ((2000, 30), (5, 12)):
        got = {tuple(r) for r in collocations.collocations(frame, top=top, at_least=at_least).collect()}
        assert got == _expected(rows, top, at_least) and got


def test_phrases_that_the_sample_lacks_are_found(spark, monkeypatch):
    rows = [(i, f"alpha beta gamma delta z{i} alpha beta", "en", 0, "") for i in range(40)]
    frame = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(collocations, "SAMPLE", 1 << 40)  # no document is in the sample: every frequent phrase is a failure
    got = {(r["phrase"], r["n"]) for r in collocations.frequent_phrases(frame).where("words > 0").collect()}
    assert got == {
        ("alpha", 80), ("beta", 80), ("gamma", 40), ("delta", 40), ("alpha beta", 80), ("beta gamma", 40), ("gamma delta", 40),
        ("alpha beta gamma", 40), ("beta gamma delta", 40), ("alpha beta gamma delta", 40),
    }
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
