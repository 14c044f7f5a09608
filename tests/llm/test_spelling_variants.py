"""Spelling variants, against edit distances of all pairs. All words are made up for these tests."""

import random
import re
from collections import Counter

from tableprep.llm.spelling_variants import spelling_variants


def one_error_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants_of_all_pairs(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_error_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return sorted((w, f or "", root(w), n, near, form_n or 0) for w, (f, n, near, form_n) in found.items())


def rows_of(variants):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in variants.collect())


def test_variants_match_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = {"".join(rng.choices("abéÀ", k=rng.randrange(4, 10))) for _ in range(60)}
    for word in list(vocabulary):
        for _ in range(4):
            at = rng.randrange(len(word))
            vocabulary.add(rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "ÿ" + word[at + 1 :]]))
    texts = [None, "", "- 12", "abcde" * 3000]
    for word in sorted(vocabulary):
        texts += [rng.choice(["{} x", "1{}2", "{},", "({})"]).format(rng.choice([word, word.upper() if word.isascii() else word]))] * (2 ** rng.randrange(8))
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = rows_of(spelling_variants(docs))
    assert got == variants_of_all_pairs(texts)
    assert len({row[2] for row in got if row[1]}) > 3 and any(row[1] and row[1] != row[2] for row in got)


def test_long_chains_ties_and_empty_tables(spark):
    chain = ["aaaaaaaaaa"[:i] + "bbbbbbbbbb"[i:] for i in range(9)]
    texts = [word for i, word in enumerate(chain) for _ in range(3 * 2**i)] + ["xxxxx"] * 3 + ["xxxxy", "xxxxz"] * 6
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {row[0]: row for row in rows_of(spelling_variants(docs))}
    assert all(got[word][2] == chain[-1] for word in chain)
    assert got["xxxxx"][1] == "xxxxy" and got["xxxxz"][1] == ""
    assert spelling_variants(docs.where("false")).count() == 0
