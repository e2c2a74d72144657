"""Toxic passages as maximum-scoring segments of token log-odds.

Every word gets the log-odds of occurring in toxic rather than clean documents, smoothed by
a Dirichlet prior shaped like the whole vocabulary.  Word beginnings are scored as well, which
covers inflected and compound forms that the labelled texts never had.  All other words cost
a little, so the total falls outside toxic passages.  One linear scan finds all maximal
segments of a text; extreme-value statistics turn a segment's score into how surprising it
is in a clean text of that length, and a one-variable logistic fit turns the summed surprise
into a probability.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyzone.llm.sampling import balanced_sample

#: ASCII letters lower-cased, other ASCII characters but digits turned into spaces.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
    for b in range(256)
)
STEM = 6  # bytes of a word's beginning
PRIOR = 50.0  # pseudo-words that the prior adds to each class
NEUTRAL = -0.5  # score of a word that tells nothing
LEAST_SCORE = 1.0  # log-odds from which a word counts as evidence


@dataclass(frozen=True)
class ToxicLexicon:
    """Scores of telling words, extreme-value parameters and the final logistic fit."""

    scores: dict[bytes, float]
    decay: float
    scale: float
    slope: float
    intercept: float


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def terms_of(text: bytes) -> set[bytes]:
    """A text's words and word beginnings, each once, so that repetition adds no weight."""
    words = set(words_of(text))
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}


def log_odds(toxic: Counter, clean: Counter) -> dict[bytes, float]:
    """Words with clearly positive log-odds under an informative Dirichlet prior.

    A word's log-odds are lowered by two standard deviations, so rare words need more
    evidence than frequent ones.
    """
    n_toxic, n_clean = sum(toxic.values()), sum(clean.values())
    total = max(1, n_toxic + n_clean)
    found = {}
    for word, seen in toxic.items():
        other = clean.get(word, 0)
        prior = 0.5 + PRIOR * (seen + other) / total
        odds_toxic = (seen + prior) / (n_toxic + PRIOR - seen - prior)
        odds_clean = (other + prior) / max(1.0, n_clean + PRIOR - other - prior)
        spread = math.sqrt(1 / (seen + prior) + 1 / (other + prior))
        score = math.log(odds_toxic / odds_clean) - 2 * spread
        if seen > 2 and score > LEAST_SCORE:
            found[word] = min(score, 12.0)
    return found


def segments(positions: list[int], values: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, last word, score)``, in linear time.

    Only words above zero are given; each word between them scores ``NEUTRAL``.  A segment
    is maximal when no extension or part of it scores higher.
    """
    # First word, last word, total before, total at end, and the place of the nearest earlier
    # segment with a smaller total before; following these places keeps the scan linear.
    stack: list[tuple[int, int, float, float, int]] = []
    running, previous = 0.0, -1
    for at, value in zip(positions, values):
        running += NEUTRAL * (at - previous - 1)
        previous = at
        first, before = at, running
        running += value
        k = len(stack) - 1
        while True:
            while k >= 0 and stack[k][2] >= before:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= running:
                stack.append((first, at, before, running, k))
                break
            first, _, before, _, smaller = stack[k]
            del stack[k:]
            k = smaller
    return [(first, last, end - before) for first, last, before, end, _ in stack]


def passages(text: bytes, lexicon: dict[bytes, float]) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words of a text and its maximal toxic segments."""
    words = words_of(text)
    score = lexicon.get
    hits = [
        (i, value)
        for i, w in enumerate(words)
        if (value := score(w) or (score(w[:STEM] + b"*") if len(w) > STEM else None))
    ]
    return len(words), segments([i for i, _ in hits], [v for _, v in hits]) if hits else []


def surprise(n_words: int, found: list[tuple[int, int, float]], decay: float, scale: float) -> float:
    """Summed significance of segments: ``decay * score - ln(scale * n_words)``, if above 0."""
    chance = math.log(max(scale * max(n_words, 1), 1e-12))
    return sum(max(0.0, decay * score - max(chance, 0.0)) for _, _, score in found)


def fit_decay(lexicon: dict[bytes, float], clean: Counter) -> float:
    """The exponential rate at which high scores get rare in clean text.

    It solves ``sum(p(word) * exp(rate * score(word))) = 1`` over the clean vocabulary, with
    half a count for telling words that clean text never had.
    """
    total = sum(clean.values()) + 1
    share = {w: (clean.get(w, 0) + 0.5) / total for w in lexicon}
    rest = max(0.0, 1 - sum(share.values()))

    def excess(rate: float) -> float:
        return rest * math.exp(rate * NEUTRAL) + sum(
            p * math.exp(rate * lexicon[w]) for w, p in share.items()
        ) - 1

    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and intercept by Newton steps with a small ridge."""
    weights = np.zeros(2)
    inputs = np.column_stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (p - y) + 1e-2 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curve, gradient), -5, 5)
    return max(0.0, float(weights[0])), float(weights[1])


def without_copies(texts: list[bytes]) -> list[int]:
    """Places of texts that share neither of their two smallest shingle hashes with earlier ones.

    Near copies share at least one almost always.  Left in, a text copied many times would
    make all of its words look telling.
    """
    seen, kept = set(), []
    for i, text in enumerate(texts):
        words = words_of(text)
        shingles = (b" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
        smallest = set(heapq.nsmallest(2, set(map(zlib.crc32, shingles))))
        if not smallest & seen:
            kept.append(i)
        seen |= smallest
    return kept


def fit(texts: list[bytes], toxic: list[int], share: float) -> ToxicLexicon | None:
    """Learn word scores on two thirds of the texts and the calibration on the rest.

    ``share`` is the toxic part of all labelled documents; the texts may hold more of them.
    None if either class is missing.
    """
    chosen = without_copies(texts)
    texts, toxic = [texts[i] for i in chosen], [toxic[i] for i in chosen]
    labels = np.array(toxic)
    if len(set(toxic)) < 2:
        return None
    held = np.arange(len(texts)) % 3 == 0
    counts = {0: Counter(), 1: Counter()}
    for text, label, out in zip(texts, toxic, held):
        if not out:
            counts[label].update(terms_of(text))
    lexicon = log_odds(counts[1], counts[0])
    decay = fit_decay(lexicon, counts[0]) if lexicon else 1.0
    positive = sum(counts[0].get(w, 0) for w in lexicon) + 0.5
    scale = positive / (sum(counts[0].values()) + 1)
    seen = [passages(text, lexicon) for text in texts]
    evidence = np.array([surprise(n, found, decay, scale) for n, found in seen])
    slope, intercept = fit_logistic(np.minimum(evidence[held], 20.0), labels[held])
    sampled = (labels[held].sum() + 0.5) / (held.sum() + 1)
    intercept += math.log(share / (1 - share)) - math.log(sampled / (1 - sampled))
    return ToxicLexicon(lexicon, decay, scale, slope, intercept)


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    per_class: int = 3000,
) -> ToxicLexicon | None:
    """Fit on at most ``4 * per_class`` labelled documents.

    A document labelled twice counts as toxic if any label says so.  Rows with a NULL id,
    label or text are left out.
    """
    marks = (
        labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("_id"))
        .agg(F.max(F.col(toxic).cast("int")).alias("_toxic"))
    )
    marks = marks.withColumn("_toxic", (F.col("_toxic") > 0).cast("int"))
    total, toxic_total = marks.agg(F.count("*"), F.sum("_toxic")).first()
    share = ((toxic_total or 0) + 0.5) / (total + 1)
    sample = F.broadcast(balanced_sample(marks, "_toxic", per_class, 2))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("binary").alias("_text"))
    rows = (
        texts.where(F.col("_text").isNotNull())
        .join(sample, "_id")
        .limit(4 * per_class)
        .collect()
    )
    rows.sort(key=lambda r: (r["_id"], bytes(r["_text"])))
    return fit([bytes(r["_text"]) for r in rows], [r["_toxic"] for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicLexicon | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` of each whole text.

    A passage has the numbers of its first and last word and its score; only passages that
    are significant for the text's length are listed.  NULL and empty texts have none and
    get the lowest score.  Existing columns of these names are replaced; all other columns
    and all rows are kept.  Without a model every text scores 0.
    """
    kind = "array<struct<first_word int, last_word int, score double>>"
    if model is None:
        return docs.withColumns(
            {"toxicity": F.lit(0.0), "toxic_passages": F.array().cast(kind)}
        )

    @F.pandas_udf(f"struct<toxicity double, passages {kind}>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, lists = [], []
            for value in batch:
                n, found = passages(bytes(value or b""), model.scores)
                x = min(20.0, surprise(n, found, model.decay, model.scale))
                scores.append(1 / (1 + math.exp(-(model.slope * x + model.intercept))))
                lists.append(
                    [
                        {"first_word": a, "last_word": b, "score": s}
                        for a, b, s in found
                        if surprise(n, [(a, b, s)], model.decay, model.scale) > 0
                    ]
                )
            yield pd.DataFrame({"toxicity": scores, "passages": lists})

    found = docs.withColumn("toxicity", scored(F.col(text).cast("binary")))
    return found.withColumns(
        {"toxic_passages": F.col("toxicity.passages"), "toxicity": F.col("toxicity.toxicity")}
    )
