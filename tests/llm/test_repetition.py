"""Runs of repeated words, against a search over every period. All texts are made up for these tests."""

import random

from tableprep.llm.repetition import find_runs, repeated_runs, run_summary


def runs_by_trying_all_periods(words, least_words=6, least_times=4):
    found = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_words, least_times * period):
                shorter = (d for d in range(1, period) if words[start : start + length - d] == words[start + d : start + length])
                if next(shorter, None) is None:
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng):
    words = [rng.choice("abc"[: rng.choice([1, 2, 3])]) for _ in range(rng.randrange(1, 60))]
    if rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 9)
        words[start:] = (words[start : start + period] * len(words))[: len(words) - start]
    return words


def test_runs_match_a_search_over_every_period():
    rng = random.Random(12)
    for _ in range(1500):
        words = random_words(rng)
        assert find_runs(words) == runs_by_trying_all_periods(words), words
        assert find_runs(words, 2, 2) == runs_by_trying_all_periods(words, 2, 2), words


def test_texts_are_cut_and_collapsed(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "x", "A a " * 4, "one two " * 9]
    for _ in range(150):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = random_words(rng)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in repeated_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want = runs_by_trying_all_periods(words)
        assert [tuple(r) for r in got[i]["runs"]] == want
        repeated = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_long_texts_repeated_rows_and_empty_tables(spark):
    long = " ".join([*map(str, range(60_000)), *["again and again"] * 20_000])
    docs = spark.createDataFrame([(1, long), (1, long), (None, "a " * 7)], "doc_id long, text string")
    rows = sorted(map(tuple, run_summary(repeated_runs(docs)).drop("runs_sha256", "collapsed_sha256").collect()), key=str)
    assert rows == [(1, 1, 60_000, 60_000, 3, 20_000_000)] * 2 + [(None, 1, 0, 7, 1, 7000)]
    assert run_summary(repeated_runs(docs.where("false"))).count() == 0
