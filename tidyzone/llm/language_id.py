"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a fixed-length window of bytes, each keeps its largest
response in the window, and a softmax layer turns the responses into one probability per
language.  The network is trained in numpy on a bounded sample of labelled documents.  To
label a document, every window of its whole text is scored and the windows' probabilities
are averaged, so a text of any length is read completely with constant memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.llm.sampling import balanced_sample

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING = 8
UNDETERMINED = "und"
#: Windows scored together; keeps the unfolded input within a few megabytes.
WINDOWS_AT_ONCE = 128


@dataclass(frozen=True)
class ByteNetwork:
    """Trained weights: byte embedding, filters over unfolded bytes, output layer."""

    labels: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Max-pooled responses, where each maximum lies, and the unfolded input."""
        unfolded = unfold(self.embedding[windows])
        responses = unfolded @ self.filters
        at = responses.argmax(axis=1)
        best = np.take_along_axis(responses, at[:, None, :], axis=1)[:, 0, :] + self.bias
        return np.maximum(best, 0), at, unfolded

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        unfolded = unfold(self.embedding[windows])
        best = (unfolded @ self.filters).max(axis=1) + self.bias
        return softmax(np.maximum(best, 0) @ self.output + self.output_bias)


def unfold(embedded: np.ndarray) -> np.ndarray:
    """For each byte position, the embeddings of the next ``max(WIDTHS)`` bytes side by side."""
    wide = max(WIDTHS)
    steps = embedded.shape[1] - wide + 1
    return np.concatenate([embedded[:, k : k + steps] for k in range(wide)], axis=2)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def to_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes; the last row is padded with zeros.

    Neighbouring windows share a filter's width less one byte, so no n-gram is cut.
    """
    step = WINDOW - max(WIDTHS) + 1
    count = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    padded = np.zeros((count - 1) * step + WINDOW, dtype=np.uint8)
    padded[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def fit(
    texts: list[bytes], langs: list[str], epochs: int = 8, batch: int = 64, seed: int = 11
) -> ByteNetwork:
    """Train on one window per text by stochastic gradient descent with Adam."""
    rng = np.random.default_rng(seed)
    labels = tuple(sorted(set(langs)))
    wanted = np.array([labels.index(x) for x in langs])
    rows = np.stack([to_windows(t)[0] for t in texts])
    wide, n_filters = max(WIDTHS), FILTERS_PER_WIDTH * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING
    mask = (np.arange(wide * EMBEDDING)[:, None] < reach).astype(np.float32)
    params = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
        "filters": rng.normal(0, 0.3, (wide * EMBEDDING, n_filters)) * mask,
        "bias": np.zeros(n_filters),
        "output": rng.normal(0, 0.2, (n_filters, len(labels))),
        "output_bias": np.zeros(len(labels)),
    }
    params = {k: v.astype(np.float32) for k, v in params.items()}
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            net = ByteNetwork(labels, **params)
            grads = gradients(net, rows[chosen], wanted[chosen])
            grads["filters"] *= mask
            for name, g in grads.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                size = 0.004 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                moved = params[name] - size * mean[name] / (np.sqrt(square[name]) + 1e-8)
                params[name] = moved.astype(np.float32)
    return ByteNetwork(labels, **params)


def gradients(net: ByteNetwork, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Cross-entropy gradients; pooling passes them only to each filter's best position."""
    pooled, at, unfolded = net.features(windows)
    n = len(windows)
    error = softmax(pooled @ net.output + net.output_bias)
    error[np.arange(n), wanted] -= 1
    error /= n
    back = (error @ net.output.T) * (pooled > 0)
    inputs = unfolded[np.arange(n)[:, None], at]  # example, filter, unfolded bytes
    to_input = back[:, :, None] * net.filters.T[None]
    embedding = np.zeros_like(net.embedding)
    for k in range(max(WIDTHS)):
        part = to_input[:, :, k * EMBEDDING : (k + 1) * EMBEDDING]
        np.add.at(embedding, np.take_along_axis(windows, at + k, axis=1), part)
    return {
        "embedding": embedding,
        "filters": np.einsum("nf,nfd->df", back, inputs),
        "bias": back.sum(axis=0),
        "output": pooled.T @ error,
        "output_bias": error.sum(axis=0),
    }


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 1000,
    max_languages: int = 200,
) -> ByteNetwork | None:
    """Fit a network on at most ``2 * per_language * max_languages`` labelled texts.

    Each sampled document gives one window from a random place in its text.  Rows without
    a language or text are left out; None if nothing is left.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    start = F.floor(F.rand(5) * F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    window = F.substring("text", start.cast("int"), F.lit(WINDOW)).cast("binary")
    sample = balanced_sample(labelled, "lang", per_language, max_languages)
    rows = sample.select("lang", window.alias("window")).collect()
    if not rows:
        return None
    return fit([bytes(r.window)[:WINDOW] for r in rows], [r.lang for r in rows])


def classify(net: ByteNetwork, texts: list[bytes]) -> tuple[list[str], list[float]]:
    """Each text's most probable label and its probability, averaged over all windows."""
    langs, scores = [], []
    pieces, owners = [], []

    def flush() -> None:
        if pieces:
            windows = np.concatenate(pieces)
            np.add.at(totals, np.concatenate(owners), net.probabilities(windows))
            pieces.clear()
            owners.clear()

    totals = np.zeros((len(texts), len(net.labels)))
    counts = np.ones(len(texts))
    held = 0
    for i, text in enumerate(texts):
        windows = to_windows(text)
        counts[i] = len(windows)
        for k in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[k : k + WINDOWS_AT_ONCE]
            pieces.append(part)
            owners.append(np.full(len(part), i))
            held += len(part)
            if held >= WINDOWS_AT_ONCE:
                flush()
                held = 0
    flush()
    totals /= counts[:, None]
    for row in totals:
        best = int(row.argmax())
        langs.append(net.labels[best])
        scores.append(float(min(1.0, row[best])))
    return langs, scores


def identify(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) for each whole text.

    Texts that are NULL or hold no letter get ``und`` and score 0, as does every text when
    there is no network.  Existing columns of these two names are replaced; all other
    columns and all rows are kept.
    """
    def has_letter(c: Column) -> Column:
        return F.coalesce(c.rlike(r"\p{L}"), F.lit(False))

    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})

    @F.pandas_udf("struct<lang string, score double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, scores = classify(net, [bytes(x or b"") for x in batch])
            yield pd.DataFrame({"lang": langs, "score": scores})

    letters = has_letter(F.col(text))
    found = docs.withColumn("lang_pred", predict(F.when(letters, F.col(text).cast("binary"))))
    return found.withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred.lang")).otherwise(UNDETERMINED),
            "lang_score": F.when(letters, F.col("lang_pred.score")).otherwise(0.0),
        }
    )
