"""Phrase mining against counts and scores in plain Python."""

import collections
import re

import numpy as np
import pytest

from civicpulse.llm import phrase_mining


def made_up_rows():
    """Made-up texts: common phrases, one that only a few documents hold, overlaps, odd characters."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "T") for b in ("ra", "n", "\x1cx", "7")]
    rows = [(lang, " ".join(rng.choice(words, 60)).replace("kan ", "kan, ") + rng.choice(["\n", "!", "\t "]) + "new york city hall")
            for lang in ("en", None, "fr") for _ in range(40)]
    rows += [("en", "one two three four five six. " * 30), ("en", "a a a a a a a a a a " * 9), ("und", "a\rb\x0bc a b"), ("en", None), ("fr", ""), ("de", " ,.\n")]
    return rows + [rows[3]] * 5


def expected(rows, least, top):
    count, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in found.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and f[q[i:j]] <= b}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sample, buffer_bytes", [(1.0, 1 << 20), (0.1, 3000), (0.0, 30)])
def test_phrases_match_plain_python(spark, sample, buffer_bytes):
    """Also where the sample is empty, so that every phrase is found by further passes, and where texts take several pieces."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = phrase_mining.frequent_phrases(docs, min_count=8, sample=sample, buffer_bytes=buffer_bytes)
    got = phrase_mining.collocations(found, 40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 8, 40)


def test_large_counts_are_exact(spark):
    a, left, right, n = 10**14 + 7, 3 * 10**17 + 1, 10**14 + 9, 9 * 10**16 + 11
    found = spark.createDataFrame([("en", "", 0, n), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)], "lang string, phrase string, length int, n long")
    assert phrase_mining.collocations(found, 1).first().score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    found = phrase_mining.frequent_phrases(spark.createDataFrame([], "lang string, text string"))
    assert phrase_mining.collocations(found, 5).count() == 0
