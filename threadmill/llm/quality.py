"""Text quality from a byte-level convolutional network written in numpy.

The network reads raw UTF-8 bytes. Learned filters run over overlapping chunks
that cover the whole document, each filter keeps its strongest response, and
the responses are combined into one probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from threadmill.llm.texts import labelled_sample, map_texts

CHUNK = 16  # bytes seen by a filter
STRIDE = 4
CHANNELS = 6
FILTERS = 32
BLOCK = 1 << 15  # chunks whose responses are held at once


@dataclass
class QualityModel:
    """Weights of the network: byte embedding, filters and output layer."""

    embedding: np.ndarray  # (256, CHANNELS)
    filters: np.ndarray  # (CHUNK * CHANNELS, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality of each whole text, whatever texts stand around it."""
        _, pooled, _ = _strongest(self, texts)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.offset, -30, 30)))


def _chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, the first chunk of each, and the chunks that reach into the next text.

    Every text is padded to whole strides plus a chunk, so that an empty one too
    has a chunk of its own.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    padded = [d + bytes(CHUNK + -len(d) % STRIDE) for d in data]
    starts = np.cumsum([0] + [len(p) // STRIDE for p in padded])
    across = starts[1:, None] - np.arange(CHUNK // STRIDE - 1, 0, -1)
    return np.frombuffer(b"".join(padded) + bytes(CHUNK), np.uint8), starts, across.ravel()


def _strongest(model: QualityModel, texts: list[str | None], places: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, each filter's strongest response in each text, and with ``places`` its chunk.

    Responses are pooled block by block, so memory does not grow with the texts. A
    chunk that reaches into the next text counts for neither.
    """
    codes, starts, across = _chunks(texts)
    pooled = np.zeros((len(texts), FILTERS), np.float32)
    best = np.repeat(starts[:-1, None], FILTERS, 1)
    for first in range(0, starts[-1], BLOCK):
        last = min(starts[-1], first + BLOCK)
        row = np.searchsorted(starts, first, side="right") - 1
        cuts = np.append(first, starts[row + 1 : np.searchsorted(starts, last)]) - first
        part = _responses(model, codes[first * STRIDE : last * STRIDE + CHUNK])
        part[across[np.searchsorted(across, first) : np.searchsorted(across, last)] - first] = 0
        seen = pooled[row : row + len(cuts)]
        found = np.maximum.reduceat(part, cuts, axis=0)
        if places:
            at = np.stack([part[a:b].argmax(0) + a for a, b in zip(cuts, [*cuts[1:], len(part)])])
            best[row : row + len(cuts)] = np.where(found > seen, at + first, best[row : row + len(cuts)])
        np.maximum(seen, found, out=seen)
    return codes, pooled, best


def _windows(model: QualityModel, codes: np.ndarray) -> np.ndarray:
    """One row of embedded bytes per overlapping chunk."""
    values = model.embedding[codes]
    count = (len(codes) - CHUNK) // STRIDE
    size = values.itemsize
    return np.lib.stride_tricks.as_strided(
        values, (count, CHUNK * CHANNELS), (STRIDE * CHANNELS * size, size), writeable=False
    )


def _responses(model: QualityModel, codes: np.ndarray) -> np.ndarray:
    """The response of every filter to every chunk."""
    responses = _windows(model, codes) @ model.filters + model.bias
    return np.maximum(responses, 0, out=responses)


def train(sample: list[tuple[str, int]], steps: int = 900, batch: int = 32, rate: float = 0.01) -> QualityModel:
    """Fit the network to labelled texts by Adam; without texts it answers one half."""
    rng = np.random.default_rng(7)
    weights = [
        rng.normal(0, 0.5, (256, CHANNELS)),
        rng.normal(0, 0.5 / np.sqrt(CHUNK), (CHUNK * CHANNELS, FILTERS)),
        np.zeros(FILTERS),
        rng.normal(0, 0.1, FILTERS),
        np.zeros(1),
    ]
    model = QualityModel(*[w.astype(np.float32) for w in weights])
    weights = [model.embedding, model.filters, model.bias, model.output, model.offset]
    if not sample:
        model.output[:] = 0
        return model
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = [sample[i] for i in rng.integers(0, len(sample), batch)]
        slopes = _slopes(model, [r[0] for r in rows], np.array([r[1] for r in rows], np.float32))
        pace = rate * min(1, 2 - 2 * step / steps)
        for w, g, m, v in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + 1e-3 * w)
    return model


def _slopes(model: QualityModel, texts: list[str], truth: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss; a filter learns from its strongest chunk in each text."""
    codes, pooled, best = _strongest(model, texts, places=True)
    score = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.offset, -30, 30)))
    error = (score - truth) / len(texts)
    back = error[:, None] * model.output * (pooled > 0)
    seen = codes[best[..., None] * STRIDE + np.arange(CHUNK)]  # text, filter, byte
    inputs = model.embedding[seen].reshape(len(texts), FILTERS, -1)
    on_filters = np.einsum("tf,tfx->xf", back, inputs)
    on_bytes = np.einsum("tf,xf->tfx", back, model.filters).reshape(*seen.shape, CHANNELS)
    on_embedding = np.zeros_like(model.embedding)
    np.add.at(on_embedding, seen.ravel(), on_bytes.reshape(-1, CHANNELS))
    return [on_embedding, on_filters, back.sum(0), error @ pooled, error.sum(keepdims=True)]


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Train on at most ``per_class`` labelled texts of each quality from the training folds."""
    return train(labelled_sample(docs, labels, "quality", {0: per_class, 1: per_class}))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the probability of good quality of every whole text.

    Null and empty texts are scored as an empty text; repeated rows keep their
    own rows; other columns are ignored. An empty table gives no rows.
    """
    return map_texts(docs, "text", ["doc_id"], "score double", lambda texts: [model.scores(texts).astype(float)])
