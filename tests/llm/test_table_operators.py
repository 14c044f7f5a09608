"""Operators on vectors, URLs and whole corpora. All rows are made up for these tests or read from the test tables."""

import os
import random
from collections import defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tableprep.llm.mixing import mix_sources, whole_copies
from tableprep.llm.neighbours import nearest
from tableprep.llm.packing import CAPACITY, closest_lengths, pack_documents
from tableprep.llm.similar_vectors import similar_vectors
from tableprep.llm.token_counts import default_pieces
from tableprep.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, rule_table, run_judge_urls
from tests.conftest import tables
from tests.helpers import multiset

ODD_VECTORS = [None, [0.0] * 8, [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")], [1.0] * 7 + [None], [1.0] * 4]
VECTORS = "vec_id long, embedding array<double>, label int"


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    points = [(c + rng.normal(size=8) * rng.choice([0, 0.05, 0.3])) * rng.uniform(0.1, 9) for c in centres for _ in range(25)]
    lengths = np.array([(8, 8, 5, 3)[i % 4] for i in range(len(points))])
    points = [np.where(np.arange(8) < n, p, 0) for n, p in zip(lengths, points, strict=True)]
    rows = [(i, [float(x) for x in p[: lengths[i]]], None if i % 17 == 0 else i % 2) for i, p in enumerate(points)]
    odd = [(1000 + i, v, 0) for i, v in enumerate(ODD_VECTORS)]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([-1 - i if x is None else x for i, _, x in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :]) & (lengths[:, None] == lengths[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    want |= {i: (0, i, True) for i, _, _ in odd}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == want
    assert similar_vectors(spark.createDataFrame(odd[:2], VECTORS)).count() == 2
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_equal_vectors_are_linked_with_each_other_and_all_links_of_their_copies(spark):
    plain, near, far = [1.0, 2.0, 0.0], [1.0, 2.01, 0.0], [-1.0, 0.0, 3.0]
    rows = [(i, plain, 1) for i in range(5, 45)] + [(i, near, 1) for i in range(2)] + [(2, far, 1), (3, plain, 2), (4, [1.0, 2.0, -0.0], 2)]
    rows += [(None, plain, 1), (99, plain, None)]
    got = {r["vec_id"]: tuple(r)[1:] for r in similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    want = {i: (41, 0, i == 0) for i in [*range(5, 45), 0, 1]}
    want |= {2: (0, 2, True), 3: (1, 3, True), 4: (1, 3, False), None: (0, None, True), 99: (0, 99, True)}
    assert got == want


def test_equal_vectors_rank_by_their_ids(spark):
    rng = np.random.default_rng(8)
    common, query = ([float(x) for x in rng.normal(size=64)] for _ in range(2))
    vectors = spark.createDataFrame([(i, common, 0) for i in range(1, 1004)] + [(0, query, 0)], VECTORS)
    got = nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(1, 21)) and len({r["score"] for r in got}) == 1


def test_neighbours_find_nine_in_ten_by_inner_product(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows + [(9000 + i, v, 0) for i, v in enumerate(ODD_VECTORS)], VECTORS)
    found = defaultdict(list)
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        assert abs(r["score"] - points[r["query_id"]] @ points[r["vec_id"]]) < 1e-9
        found[r["query_id"]].append(r["vec_id"])
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(set(ids) & set(np.argsort(-scores[q])[:20])) for q, ids in found.items())
    assert len(found) == 60 and all(len(ids) == 20 for ids in found.values()) and hits >= 0.9 * 1200


def test_neighbours_are_found_however_the_vectors_lie(spark):
    rng = np.random.default_rng(7)
    unit = rng.normal(size=(8000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    lengths = np.ones((8000, 1))
    lengths[77] = 2
    for points in (unit * rng.lognormal(0, 0.6, (8000, 1)), unit * lengths, unit + 2 * unit[0]):
        vectors = spark.createDataFrame([(i, p, 0) for i, p in enumerate(points.tolist())], VECTORS)
        scores = points[::80] @ points.T
        scores[np.arange(100), np.arange(0, 8000, 80)] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :20]
        found = nearest(vectors, vectors.where("vec_id % 80 = 0")).collect()
        assert sum(r["vec_id"] in best[r["query_id"] // 80] for r in found) >= 0.92 * 2000


def test_neighbours_of_few_rows_and_ties(spark):
    rows = [(3, [1.0, 0.0], 0), (1, [2.0, 0.0], 0), (2, [2.0, 0.0], 0), (7, [-1.0, 5.0], 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = nearest(vectors, vectors.where("vec_id = 3")).orderBy("rank").collect()
    assert [(r["vec_id"], r["rank"], r["score"]) for r in got] == [(1, 1, 2.0), (2, 2, 2.0), (7, 3, -1.0)]
    assert nearest(vectors.where("false"), vectors.where("false")).count() == 0


def test_repeated_rows_change_no_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = spark.createDataFrame([(i, p, 0) for i, p in enumerate(rng.normal(size=(60, 4)).tolist())], VECTORS)
    other = vectors.where("vec_id in (0, 7)").withColumn("embedding", F.transform("embedding", lambda x: x / 2))
    once = nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    twice = vectors.unionByName(vectors)
    assert len(once) == 60 and multiset(nearest(twice, twice.where("vec_id % 20 = 0")).collect()) == multiset(once)
    several = nearest(vectors.unionByName(other), vectors.unionByName(other).where("vec_id % 20 = 0")).collect()
    assert len({(r["query_id"], r["vec_id"]) for r in several}) == len(several) == 60


def test_neighbours_of_each_vector_length_are_found(spark):
    rows = [(0, [1.0, 1.0, 1.0], 0), *((i, [float(i), 1.0], 0) for i in range(1, 30)), (40, [2.0, 0.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = nearest(vectors, vectors.where("vec_id in (0, 5)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 40), (5, 29), (5, 28), (5, 27)]


def test_url_rules_match_every_rule_in_turn(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "a.org", "/x/y"), ("allow", "b.a.org", "/x"), ("block", "com", ""), ("allow", "co", "m/")]
    hosts = ["a.org", "B.A.org", "c.b.a.org", "xa.org", "org", "d.com:80", "com", "", ".org", "a..org"]
    urls = [f"{s}{h}{p}" for s in ("http://", "", "x://") for h in hosts for p in ("", "/", "/x", "/x/yz?/x", "/X#/x", "?a=://b.org/")]
    pages = spark.createDataFrame([(i % 50, u, "clash") for i, u in enumerate([*urls, None, urls[3], urls[3]])], "page_id int, url string, rule string")

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        at = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:at].lower(), rest[at:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[3:] if fits else (None, "allow")))

    got = judge_urls(pages, rule_table(spark, rules))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"] and got.count() == len(urls) + 3
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == judge(r["url"]) for r in got.collect())
    assert judge_urls(pages, rule_table(spark, [])).where("rule is not null").count() == 0
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_page_verdicts_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tables(scale)}/pages.parquet')")
        assert multiset(run_judge_urls(spark, tables(scale)).collect()) == multiset(con.sql(PAGE_VERDICTS_SQL).fetchall())


def test_copies_of_a_handful_of_documents_reach_their_words():
    rng = random.Random(2)
    for _ in range(100):
        sizes = sorted((rng.randrange(1, 3000) for _ in range(12)), reverse=True)
        rates = [rng.uniform(0.2, 1.8) for _ in sizes]
        copies = whole_copies(sizes, rates, 2)
        missing = sum(r * s for r, s in zip(rates, sizes, strict=True)) - sum(c * s for c, s in zip(copies, sizes, strict=True))
        assert all(0 <= c <= 2 for c in copies) and abs(missing) <= max(sizes) / 2


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["b", "a", None, "ä", "Z", "Z", "Z"]), "w " * int(rng.paretovariate(1.1) * 5 % 900)) for i in range(2500)]
    docs = spark.createDataFrame([*docs, (None, "b", None), (9999, "empty", " ")], "doc_id long, source string, text string")
    rows = mix_sources(docs.join(docs.select("doc_id", F.col("source").alias("own")), "doc_id").drop("own")).collect()
    mixed = {r["doc_id"]: r for r in rows}
    assert all(0 <= r["copies"] <= 2 for r in rows)
    sums, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in docs.where("doc_id is not null").collect():
        m = mixed[r["doc_id"]]
        sums[r["source"]] += m["size"] * m["copies"]
        sizes[r["source"]] += m["size"]
        targets[r["source"]] = m["target"]
    total, left, want = 1.5 * sum(sizes.values()), dict(zip(["Z", "a", "b", "empty", "ä", None], [3, 1, 2, 3, 1, 2], strict=True)), {}
    while True:  # share by weight; whoever is above twice its size stays there
        share = {s: w * (total - sum(want.values())) / sum(left.values()) for s, w in left.items()}
        full = {s: 2 * sizes[s] for s in left if share[s] >= 2 * sizes[s]}
        if not full:
            break
        want |= full
        left = {s: w for s, w in left.items() if s not in full}
    want |= share
    assert all(abs(targets[s] - want[s]) <= 1e-6 * max(1, want[s]) for s in want)
    assert all(abs(sums[s] - want[s]) <= max(3, 0.01 * want[s]) for s in want)
    again = {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(5)).collect()}
    assert all(again[i] == r["copies"] for i, r in mixed.items())


def test_closest_lengths_match_every_subset():
    rng = random.Random(9)
    for _ in range(200):
        lengths = [rng.randrange(1, 40) for _ in range(rng.randrange(9))]
        capacity = rng.randrange(1, 80)
        sums = {sum(x for k, x in enumerate(lengths) if mask >> k & 1) for mask in range(1 << len(lengths))}
        chosen = closest_lengths({x: lengths.count(x) for x in lengths}, capacity)
        assert sum(chosen) == max(s for s in sums if s <= capacity)
        assert all(chosen.count(x) <= lengths.count(x) for x in chosen)


def test_packing_loses_and_pads_nothing(spark):
    rng = random.Random(7)
    texts = [None, "", "long " * 5000, *["same length here"] * 900, *(" ".join(str(rng.random()) for _ in range(rng.randrange(90))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, default_pieces()).collect():
        assert len(r["ids"]) == 4 * r["length"]
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    import tiktoken

    from tableprep.llm.packing import SPLITS

    ranks = {p: i for i, p in enumerate(default_pieces())}
    encode = tiktoken.Encoding("test", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(b for _, b in sorted(documents[i])), np.uint32)
        assert ids.tolist() == [*encode(text or ""), 0]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == CAPACITY or at < CAPACITY and at & (at - 1) == 0


def test_packed_ids_are_those_of_the_tokenizer_file(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts around the mark that has an id of its own.
    texts = ["one<|endoftext|>two", "a  <|endoftext|>  b\n", "<|endoftext|><|endoftext|>", "<|endoftext|", "it's 12 \u00e9\U0001f600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(bytes)
    for r in pack_documents(docs, default_pieces()).orderBy("doc_id", "start").collect():
        got[r["doc_id"]] += r["ids"]
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i], np.uint32).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_pipeline_judges_rows_that_share_an_id_by_their_own_text(spark):
    def text(seed):
        return " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=40))

    rows = [(1, "a", text(1)), (5, "a", text(1)), (5, "a", text(2)), (5, "b", text(3)), (5, "b", text(3)), (None, "b", text(4)), (6, "b", " "), (6, "b", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert multiset(kept.collect()) == multiset([rows[0], *rows[2:4], *rows[5:7]])
    # Without usable ids, sources still reach their targets: 3 to 1 of 1.5 times all words, two copies at most.
    docs = spark.createDataFrame([(None if i % 2 else 7, "ab"[i % 4 > 1], f"w{i} " * 9) for i in range(400)], docs.schema)
    assert sorted(map(tuple, corpus_pipeline.mix(spark, docs, "").groupBy("source").count().collect())) == [("a", 400), ("b", 200)]


def test_pipeline_keeps_clean_documents_and_takes_odd_tables(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    twice = docs.unionByName(docs.limit(3)).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.drop_near_copies(spark, twice, tables("odd"))
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == kept.where("doc_id is not null").select("doc_id").distinct().count()
    assert kept.where("doc_id is null").count() == 2
    packed = corpus_pipeline.run(spark, tables("odd"))
    assert packed.where(f"length < 1 or length > {CAPACITY}").isEmpty() and packed.count() > 0
    none = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, tables("odd"))
    assert none.count() == 0
