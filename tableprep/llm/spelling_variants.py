"""Groups spellings of one word: words that differ by a single typing error, under the commonest of them.

Of two words, the longer one (or the first in order) gives two chunks that don't
overlap: its first and its last half.  One error spoils one chunk at most.  The
other word gives grams of that length with their positions, and the unspoiled
chunk is among them, in its own place or one place further left.  So words are
joined on chunk, length and place, and what meets is confirmed by its edit
distance.  Only distinct words are joined, never the texts that hold them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.sources.storage import RoundTables, cut_lineage

#: Letters of ASCII and of Latin-1; only A-Z are lower-cased.
WORD = "[a-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A spelling belongs to a form that occurs at least so many times as often.
TIMES_AS_COMMON = 2


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words in whole texts that are long and common enough."""
    lowered = F.translate(docs[text_column].cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _place(longer: Column, end: bool, text: Column) -> Column:
    """What must be equal: the chunk, the length of the word that it is from, and which half it is."""
    return F.struct(longer.alias("length"), F.lit(end).alias("end"), text.alias("text"))


def _chunks(word: Column) -> Column:
    """A word's first and last half; an odd word's middle letter is in neither."""
    length = F.length(word)
    half = F.shiftright(length, 1)
    return F.array(_place(length, False, F.substring(word, F.lit(1), half)), _place(length, True, F.substring(word, length - half + 1, half)))


def _grams(word: Column) -> Column:
    """The grams of a word that a chunk can be, from a word of the same length or one letter longer."""
    grams = []
    for longer in (F.length(word), F.length(word) + 1):
        half = F.shiftright(longer, 1)
        grams += [_place(longer, False, F.substring(word, F.lit(1), half)), _place(longer, True, F.substring(word, F.length(word) - half + 1, half))]
    return F.array(*grams)


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of words that one inserted, deleted or replaced letter turns into each other, once: ``a``, ``n_a``, ``b``, ``n_b``."""
    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_chunks(F.col("word"))).alias("place"))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(_grams(F.col("word"))).alias("place"))
    first_half = F.expr("left(a, shiftright(length(a), 1)) = left(b, shiftright(length(a), 1))")
    met = chunks.join(grams, "place").where((F.length("a") > F.length("b")) | (F.col("a") < F.col("b")))
    # Where both halves are unspoiled, the first one reports the pair.
    met = met.where(~F.col("place.end") | ~first_half)
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a ``form``: each round goes twice as far along the forms.

    Forms are ever more common, so there is no circle and few rounds are needed.
    """
    rounds = RoundTables(forms.sparkSession, "word_forms")
    roots = rounds.cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = rounds.cut(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT
) -> DataFrame:
    """Finds for each word of a corpus the spelling that it is most likely a variant of.

    Returns one row per distinct word of ``least_letters`` (4 or more) and
    ``least_count`` occurrences: ``word``; ``form``, the commonest word one
    typing error away (of several, the first in binary order), if it is at
    least ``TIMES_AS_COMMON`` times as common, else null; ``root``, where
    following the forms ends; ``n``; ``n_near``, the words one error away; and
    ``form_n``.  Null and empty texts have no words; an empty table gives no rows.
    """
    counts = cut_lineage(word_counts(docs, text_column, least_letters, least_count), "word_counts")
    pairs = near_words(counts)
    near = pairs.selectExpr("inline(array(struct(a AS word, n_b AS n, b AS near), struct(b AS word, n_a AS n, a AS near)))")
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= TIMES_AS_COMMON * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = cut_lineage(found, "near_words")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
