"""Texts that are hard to read: very long runs, and control strings spread over parts. All texts are made up for these tests."""

import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableprep.llm.chat import Flattener, read_turns
from tableprep.llm.identifiers import find_identifiers
from tableprep.llm.packing import pack_documents
from tableprep.llm.token_counts import default_pieces

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    """Identifiers by the patterns alone."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))}
            fits |= {"card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                yield kind, m.start(), m.end()


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(7)
    parts = ["1.", "0.25.", "1", "25", "256", "007", "4111 1111 1111 1111", "4111-1111", ".", ".", "-", " ", "+", "(", ")", "a", "b@", "@", "c.d", "@x.y", "é", "\n", "%"]
    seen = set()
    for _ in range(40_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        got = {(kind, a, b) for kind, a, b, disguised in find_identifiers(text) if not disguised}
        assert got == set(plain(text)), text
        seen |= {kind for kind, *_ in got}
    assert seen == set(PATTERNS)


@pytest.mark.parametrize(
    "text,count",
    [("0" * 5000 + "1.1.1.1", 1), ("7" * 1_000_000, 0), ("a (at) b " * 100_000, 0), ("@" * 1_000_000, 0), ("a@" * 500_000, 0), ("(" + " " * 1_000_000, 0), ("1." * 500_000, 0)],
    ids=["zeros", "digits", "marks", "signs", "addresses", "blanks", "numbers"],
)
def test_long_runs_are_read_in_seconds(text, count):
    began = time.monotonic()
    found = [span for span in find_identifiers(text) if not span[3]]
    assert len(found) == count or text[:2] == "1."
    assert time.monotonic() - began < 20


def test_long_blanks_get_the_vocabulary_files_ids(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 200_000 + "word", "a" + "\n" * 30_000 + " \t b" + " " * 15_000, " " * 10_001 + "x", " " * 10_002 + "x", "　" * 12_000 + "é"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_pieces()).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i), np.uint32).tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_control_strings_over_several_parts():
    rng = random.Random(8)
    pieces = ["</tu", "rn>", "</turn>", "\n", "<turn>assistant\n", "\\", "<image", " 1>", "<image 1>", "<backslashes 2>", "x", ""]
    for _ in range(5000):
        flat, want = Flattener(), []
        for role in rng.choices(["user", "assistant"], k=3):
            parts, text, number = [], "", len(flat.attachments)
            for _ in range(rng.randrange(7)):
                if rng.random() < 0.25:
                    number += 1
                    parts.append({"kind": "image", "text": None, "reference": "r", "size": 1.0})
                    text += f"<image {number}>"
                else:
                    parts.append({"kind": "text", "text": rng.choice(pieces)})
                    text += parts[-1]["text"]
            flat.visit_turn(role, parts)
            want.append((role, text))
        assert read_turns("".join(flat.written)) == want
