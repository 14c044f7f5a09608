"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their stems (first bytes), each
known by a 64-bit hash.  Beside a weight, every term has a small vector, and
each pair of terms in a document adds the product of their vectors: an insult
next to a mention of a group can weigh more than both do alone.  A term is used
if it tells toxic documents from others by itself, or together with another one
in documents that single terms don't explain.

The model is fitted on a bounded sample of labelled documents; scoring reads
every document whole, in one pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.words import Words, find_words, text_slices, word_hashes
from tableprep.sources.readers import read_named_table

#: Labelled documents to learn from, at most; those with the smallest hashes of their ids.
SAMPLE_ROWS = 12_000
STEM_BYTES = (4, 5)
#: A term or pair tells if it is in so many sampled documents and its share of toxic ones is so many deviations off.
MIN_DOCUMENTS, MIN_DEVIATIONS = 4, 5.0
FACTORS = 8
#: Terms whose pairs are counted at a time.
_BLOCK = 1024


@dataclass
class ToxicityModel:
    terms: np.ndarray  # hashes of the terms, in order
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row for each term


def _terms(words: Words) -> np.ndarray:
    """Hashes of each word and its stems, one row per word."""
    stems = [Words(words.data, words.starts, np.minimum(words.ends, words.starts + n), words.first) for n in STEM_BYTES]
    return np.column_stack([word_hashes(words), *map(word_hashes, stems)])


def _sampled_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(2)):
            words = find_words(texts, lower=True, terms=True)
            terms = _terms(words)
            own = [np.unique(terms[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            known = [batch.column(i).slice(at, len(texts)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*known, pa.array(own, pa.binary())], ["id", "toxic", "terms"])
            at += len(texts)


def _present(documents: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """Which documents (rows) hold which of the sorted terms (columns)."""
    return np.array([np.isin(terms, d, assume_unique=True) for d in documents]).reshape(len(documents), len(terms))


def _document_counts(documents: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    held, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *documents]), return_counts=True)
    out = np.zeros(len(terms), np.int64)
    out[np.isin(terms, held, assume_unique=True)] = counts[np.isin(held, terms, assume_unique=True)]
    return out


def _telling_terms(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose share of toxic documents is hardly chance."""
    terms, counts = np.unique(np.concatenate(documents), return_counts=True)
    terms, counts = terms[counts >= MIN_DOCUMENTS], counts[counts >= MIN_DOCUMENTS]
    hits, rate = _document_counts([d for d, y in zip(documents, toxic, strict=True) if y], terms), toxic.mean()
    return terms[np.abs(hits - counts * rate) >= MIN_DEVIATIONS * np.sqrt(counts * rate * (1 - rate))]


def _telling_pairs(documents: list[np.ndarray], toxic: np.ndarray, missed: np.ndarray) -> np.ndarray:
    """The terms of pairs that tell toxic documents better than either term does alone.

    Candidates meet in ``missed`` toxic documents more often than their
    frequencies in clean ones let expect.  All documents then decide.
    """
    unexplained = [documents[i] for i in missed]
    terms, counts = np.unique(np.concatenate(unexplained), return_counts=True)
    terms = terms[counts >= MIN_DOCUMENTS]
    clean = [d for d, y in zip(documents, toxic, strict=True) if not y]
    share = _document_counts(clean, terms) / len(clean)
    inside, found = _present(unexplained, terms).astype(np.float32), [np.zeros((0, 2), np.int64)]
    for at in range(0, len(terms), _BLOCK):
        together = inside[:, at : at + _BLOCK].T @ inside
        expected = len(missed) * np.outer(share[at : at + _BLOCK], share) + 0.5
        pairs = np.argwhere((together >= MIN_DOCUMENTS) & (together - expected >= MIN_DEVIATIONS * np.sqrt(expected))) + [at, 0]
        found.append(pairs[pairs[:, 0] < pairs[:, 1]])
    pairs = np.concatenate(found)
    used = np.unique(pairs)

    def count(bits: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)

    holding = [np.packbits(_present(documents, terms[used[at : at + _BLOCK]]).T, axis=1) for at in range(0, len(used), _BLOCK)]
    if not holding:
        return terms[:0]
    holding, hits = np.concatenate(holding), np.packbits(toxic > 0)
    alone = np.clip(count(holding & hits) / count(holding), toxic.mean(), 0.999)
    telling = [np.zeros(0, np.int64)]
    for at in range(0, len(pairs), 16 * _BLOCK):
        a, b = np.searchsorted(used, pairs[at : at + 16 * _BLOCK]).T
        both = holding[a] & holding[b]
        n, rate = count(both), np.maximum(alone[a], alone[b])
        telling.append(pairs[at : at + 16 * _BLOCK][count(both & hits) - n * rate >= MIN_DEVIATIONS * np.sqrt(n * rate * (1 - rate))].ravel())
    return terms[np.unique(np.concatenate(telling))]


def _fit(present: np.ndarray, toxic: np.ndarray, passes: int = 30, rows: int = 256, rate: float = 0.02, decay: float = 1e-4):
    """Bias, weights and factors that minimise the logistic loss, by Adam steps over shuffled rows."""
    rng = np.random.default_rng(4)
    k = present.shape[1]
    prior = np.log(toxic.mean() / (1 - toxic.mean()))
    values = np.concatenate([[prior], np.zeros(k), rng.normal(0, 0.01, k * FACTORS)])
    slope, spread, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(passes):
        order = rng.permutation(len(toxic))
        for at in range(0, len(order), rows):
            x, y = present[order[at : at + rows]], toxic[order[at : at + rows]]
            v = values[k + 1 :].reshape(k, FACTORS)
            sums, logit = x @ v, _logits_of(x, values[0], values[1 : k + 1], v)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)
            towards = np.concatenate([[error.sum()], x.T @ error, (x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None]).ravel()])
            towards[1:] += decay * values[1:]
            step += 1
            slope = 0.9 * slope + 0.1 * towards
            spread = 0.999 * spread + 0.001 * towards**2
            values -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return float(values[0]), values[1 : k + 1].copy(), values[k + 1 :].reshape(k, FACTORS).copy()


def _logits_of(present: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return bias + present @ weights + 0.5 * (((present @ factors) ** 2).sum(axis=1) - present @ (factors**2).sum(axis=1))


def held_out(identifier: Column) -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id; always without an id."""
    return F.coalesce(F.crc32(identifier.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learns from labelled documents that aren't held out, ``SAMPLE_ROWS`` at most.

    Rows without an id or label are ignored; of several labels for one id the
    largest counts, and of several texts only one.  Without examples of both kinds the model gives every
    document the share of toxic ones (0.0 if there are no labels at all).
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"))
    known = known.where(F.col("id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("id")))
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    sample = texts.join(F.broadcast(known), "id").select("id", "toxic", "text")
    # One row per id, however often the table repeats it.
    sample = sample.mapInArrow(_sampled_terms, "id {}, toxic int, terms binary".format(dict(texts.dtypes)["id"]))
    sample = sample.groupBy("id").agg(F.max("toxic").alias("toxic"), F.min("terms").alias("terms"))
    # Sorted, since rows arrive in any order and the fit should repeat exactly.
    found = sorted((bytes(r["terms"]), r["toxic"]) for r in sample.toLocalIterator())
    toxic = np.array([y for _, y in found], np.float64)
    nothing = np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, FACTORS))
    if not 0 < toxic.sum() < len(toxic):
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(nothing[0], 30.0 if share else -30.0, *nothing[1:])
    documents = [np.frombuffer(x, np.uint64) for x, _ in found]
    terms = _telling_terms(documents, toxic)
    present = _present(documents, terms).astype(np.float32)
    model = _fit(present, toxic)
    missed = np.flatnonzero((_logits_of(present, *model) < 0) & (toxic > 0))
    more = np.setdiff1d(_telling_pairs(documents, toxic, missed), terms) if len(missed) >= MIN_DOCUMENTS else terms[:0]
    if len(more):
        terms = np.union1d(terms, more)
        model = _fit(_present(documents, terms).astype(np.float32), toxic)
    return ToxicityModel(terms, *model)


def _logits(model: ToxicityModel, texts: pa.LargeStringArray) -> np.ndarray:
    words = find_words(texts, lower=True, terms=True)
    likely = np.zeros(1 << 16, bool)
    likely[model.terms >> np.uint64(48)] = True
    terms = _terms(words)
    word, column = np.nonzero(likely[terms >> np.uint64(48)])
    terms = terms[word, column]
    term = np.searchsorted(model.terms, terms)
    hit = model.terms[np.minimum(term, len(model.terms) - 1)] == terms if len(model.terms) else np.zeros(0, bool)
    text = np.searchsorted(words.first, word[hit], "right") - 1
    pairs = np.unique(text * len(model.terms) + term[hit])
    text, term = np.divmod(pairs, max(1, len(model.terms)))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values[term], len(texts))

    logit = model.bias + total(model.weights)
    for factor in model.factors.T:
        logit += 0.5 * (total(factor) ** 2 - total(factor**2))
    return logit


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """Adds each document's toxicity, from 0 to 1, to its columns; null and empty texts get the score of no terms.

    An existing column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(*[docs[c] for c in kept]).schema.add(name, "double")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(kept.index(text_column))
            logits = [_logits(model, part) for part in text_slices(texts.cast(pa.string()))]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *logits]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*kept, name])

    return docs.select(*[docs[c] for c in kept]).mapInArrow(score, schema)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores the whole corpus with a model fitted on its labels."""
    docs = read_named_table(spark, tables, "documents").select("doc_id", "text")
    scores = toxicity_scores(docs, fit_toxicity(docs, read_named_table(spark, tables, "labels")), name="score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
