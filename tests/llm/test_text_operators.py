"""Operators on texts, each against a plain version of what it computes. All texts are made up for these tests."""

import hashlib
import random
import re

import pytest

from tableprep.llm.chat import escape, format_conversations, formatted_digests, read_turns, text_parts, unescape
from tableprep.llm.identifiers import find_identifiers, identifier_spans, masked_text
from tableprep.llm.near_copies import near_copies
from tableprep.llm.token_counts import token_counts
from tableprep.llm.toxicity import fit_toxicity, toxicity_scores

DOCS = "doc_id long, text string, kept string, id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("block_docs", [256, 2])
def test_near_copies_match_all_pairs(spark, monkeypatch, block_docs):
    from tableprep.llm import near_copies as module

    monkeypatch.setattr(module, "BLOCK_DOCS", block_docs)
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one two", "ONE\ttwo", "one two three"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 30, 90, 400]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = [(i, texts[t], "clash", "clash") for i, t in enumerate(order)]
    got = {r["doc_id"]: r for r in near_copies(spark.createDataFrame(docs, DOCS), shingle_words=4).collect()}

    sets = {}
    for i, text, *_ in docs:
        w = [x.lower() for x in words(text)]
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_near_copies_of_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    rows = sorted(map(tuple, near_copies(docs).collect()), key=str)
    assert rows == [(4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True), (None, 2, None, True)]
    assert near_copies(docs.where("false")).count() == 0


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    from tableprep.llm import near_copies as module

    monkeypatch.setattr(module, "BLOCK_DOCS", 4)
    base = [f"w{k}" for k in range(100)]
    docs = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(40)]
    rows = near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0} and sum(r["kept"] for r in rows) == 1


def test_token_counts_match_greedy_pieces(spark):
    pieces = [b" ", b" a", b" ab", b"b", b"c", b"bcd", b"d", b"abc", b"a", b" abcdx", "é".encode(), b"cdcd", b"dcdcb"]
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcd \n") for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "  ", "é ab", "abq cd", "abcd" * 5000, "ab " * 3000]

    def greedy(word):
        word, n = b" " + word.encode(), 0
        while word:
            best = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if best is None:
                return 1
            word, n = word[len(best) :], n + 1
        return n

    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tuple(pieces)).collect()
    want = {i: (len(words(t)), sum(map(greedy, words(t)))) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in got} == want


def test_toxicity_learns_words_stems_and_keeps_columns(spark):
    rng = random.Random(8)
    plain = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "me") for b in ("lo", "sa", "ne", "vi")]
    docs, labels = [], []
    for i in range(1500):
        text = [rng.choice(plain) for _ in range(rng.randrange(5, 60))]
        toxic = i % 6 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Grubhead!", f"snivel{rng.choice(plain)}"])
        docs.append((i, " ".join(text), "clash"))
        labels += [(i, int(toxic))] * (1 + i % 2)
    docs = spark.createDataFrame([*docs, (5000, None, "x"), (None, "", "x")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels))
    assert scores.columns == ["doc_id", "text", "toxicity"] and scores.count() == 1502
    wrong = [r for r in scores.collect() if (r["toxicity"] >= 0.5) != (r["doc_id"] is not None and r["doc_id"] < 1500 and r["doc_id"] % 6 == 0)]
    assert len(wrong) <= 3
    untaught = fit_toxicity(docs, labels.where("false"))
    assert toxicity_scores(docs, untaught).where("toxicity >= 0.01").count() == 0


@pytest.mark.parametrize("others", ["told by a word", "told by nothing"])
def test_toxicity_learns_words_that_are_harmless_alone(spark, others):
    """Made-up words ``ulm`` and ``fen`` are in 5 % of documents each, and toxic whenever they meet."""
    rng, docs, labels = random.Random(2), [], []
    for i in range(12_000):
        one, other = i % 20 == 0, i % 20 == 1 or i % 400 == 0
        words = [f"w{rng.randrange(3000)}" for _ in range(30)] + ["ulm"] * one + ["fen"] * other
        toxic = i % 10 == 7
        docs.append((i, " ".join(words + ["grubhead"] * (toxic and others == "told by a word"))))
        labels.append((i, int(toxic or (one and other))))
    model = fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    texts = ["x", "ulm", "fen", "ulm and fen"]
    got = {r["text"]: r["toxicity"] for r in toxicity_scores(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert [got[t] >= 0.5 for t in texts] == [False, False, False, True]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mail a.b@c.example, a@b", [("email", "a.b@c.example", False)]),
        ("x@y@z.example", [("email", "y@z.example", False)]),
        ("ip 10.0.0.255 and 10.0.0.256", [("ip", "10.0.0.255", False)]),
        ("4111-1111 1111 1111", [("card", "4111-1111 1111 1111", False)]),
        ("4111 1111 1111 1112", []),
        ("+49 (30) 555-0100 9", [("phone", "+49 (30) 555-0100 9", False)]),
        ("ana [at] mail (dot) example", [("email", "ana [at] mail (dot) example", True)]),
        ("ana at mail dot com", [("email", "ana at mail dot com", True)]),
        ("an\u0430@m\u0430il.example", [("email", "an\u0430@m\u0430il.example", True)]),
        ("plus four nine three zero five five five zero one zero zero", [("phone", "plus four nine three zero five five five zero one zero zero", True)]),
        ("look at a dot on the wall, two three", []),
        # Made-up addresses and numbers.
        ("j\u043ehn.smith@example.com", [("email", "j\u043ehn.smith@example.com", True), ("email", "hn.smith@example.com", False)]),
        ("call +1 five five five 867 5309 now", [("phone", "+1 five five five 867 5309", True)]),
        ("+1 (five five five) 867-53 zero nine", [("phone", "+1 (five five five) 867-53 zero nine", True)]),
        ("room 12, " + "four" + " one" * 15, [("card", "four" + " one" * 15, True)]),
        ("ask ana at firma dot nl", [("email", "ana at firma dot nl", True)]),
        ("ask john dot smith at example dot com", [("email", "john dot smith at example dot com", True)]),
        ("", []),
    ],
)
def test_identifiers_are_spans_of_the_source(text, found):
    assert [(kind, text[a:b], disguised) for kind, a, b, disguised in find_identifiers(text)] == found


def test_identifier_columns_take_nulls_and_mask(spark):
    df = spark.createDataFrame([(1, None), (2, "\U0001f600 a@b.example!"), (3, "")], "doc_id long, text string")
    rows = df.select("doc_id", identifier_spans(df["text"]).alias("s"), masked_text(df["text"]).alias("m")).collect()
    assert [(len(r["s"]), r["m"]) for r in rows] == [(0, None), (1, "\U0001f600 <email>!"), (0, "")]
    assert (rows[1]["s"][0]["start"], rows[1]["s"][0]["end"]) == (2, 13)


def test_chat_reads_back_what_it_formats(spark):
    odd = ["</turn>", "\\", "a\n</turn>\n<turn>user\n", "\\</turn>", "\\\\<turn>", "<image 1>", "", None, "é\U0001f600"]
    assert all(unescape(escape(t)) == t for t in odd if t is not None)
    rows = [(c, t, r, text) for c in (1, 2) for t, (r, text) in enumerate(zip(["user", "assistant", None] * 3, odd, strict=True))]
    rows += [(3, None, "assistant", "last"), (3, 0, "assistant", "first"), (None, 1, "us\ner%", "x")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(text_parts(turns))
    texts = {r["conv_id"]: r["formatted"] for r in formatted.collect()}
    assert read_turns(texts[1]) == [(r or "", t or "") for r, t in zip(["user", "assistant", None] * 3, odd, strict=True)]
    assert read_turns(texts[3]) == [("assistant", "first"), ("assistant", "last")] and read_turns(texts[None]) == [("us\ner%", "x")]
    loss = {r["conv_id"]: r["loss_sha256"] for r in formatted_digests(formatted).collect()}
    assert loss[1] == hashlib.sha256("".join(t or "" for t in odd[1::3]).encode()).hexdigest()


def test_chat_attachments_become_numbered_placeholders(spark):
    parts = "array(named_struct('kind','text','text','see ','reference',null,'size',null), named_struct('kind','image','text',null,'reference','a.png','size',7840d), named_struct('kind','audio','text',null,'reference','b.wav','size',2d))"
    row = format_conversations(spark.sql(f"select 1L conv_id, 0 turn, 'user' role, {parts} parts")).collect()[0]
    assert read_turns(row["formatted"]) == [("user", "see <image 1><audio 2>")]
    assert [tuple(a) for a in row["attachments"]] == [(1, "image", "a.png", 10), (2, "audio", "b.wav", 50)] and row["attachment_tokens"] == 60
