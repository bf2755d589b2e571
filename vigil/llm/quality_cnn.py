"""Quality classifier: a byte-level convolutional network written in numpy.

A text is read as overlapping chunks of bytes that together cover all of it.
Every learned filter looks at short byte windows; its strongest response in a
chunk is kept (max-pooling), squashed, averaged over the chunks and combined
into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.boosting import sigmoid
from vigil.llm.labels import training_rows
from vigil.llm.text import map_texts

WIDTH = 6      # bytes a filter sees
STRIDE = 3     # windows start at every third byte, so neighbours overlap by half
CHUNK = 64     # windows pooled together; a chunk spans 195 bytes
STEP = 60      # windows between chunk starts: neighbouring chunks overlap
FILTERS = 16
BLOCK = 2048   # chunks convolved at a time, which bounds the memory of long texts


@dataclass
class Network:
    """``filters[k, b]`` is what byte ``b`` at place ``k`` of a window adds to each filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float


def chunks(text: bytes) -> np.ndarray:
    """The text's windows by chunk: an index array (chunks, CHUNK) of window starts.

    The last window and the last chunk are moved back to end with the text, so
    no byte is left out and none is padded; texts shorter than a window are
    padded with zero bytes by the caller.
    """
    last = max(len(text) - WIDTH, 0)
    windows = np.minimum(np.arange(0, last + STRIDE, STRIDE), last)
    starts = np.arange(0, max(len(windows) - CHUNK, 0) + STEP, STEP)
    starts = np.minimum(starts, max(len(windows) - CHUNK, 0))
    places = np.minimum(starts[:, None] + np.arange(CHUNK), len(windows) - 1)
    return windows[places]


def pooled(network: Network, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, and the window start that gave it."""
    responses = network.filters[0][data[starts]]
    for k in range(1, WIDTH):
        responses += network.filters[k][data[starts + k]]
    best = responses.argmax(axis=1)
    return np.take_along_axis(responses, best[:, None], 1)[:, 0], np.take_along_axis(starts, best, 1)


def as_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)


def probability(network: Network, text: bytes) -> float:
    """Quality of one text; the memory used does not depend on its length beyond the bytes themselves."""
    data, starts = as_bytes(text), chunks(text)
    total = np.zeros(FILTERS)
    for at in range(0, len(starts), BLOCK):
        strongest, _ = pooled(network, data, starts[at:at + BLOCK])
        total += np.tanh(np.maximum(strongest + network.filter_bias, 0)).sum(axis=0, dtype=np.float64)
    return float(sigmoid(np.array(total / len(starts) @ network.weights + network.bias)))


def train(rows: list[tuple[bytes, int]], epochs: int = 4, rate: float = 0.01, batch: int = 16,
          seed: int = 7) -> Network:
    """Fit the filters by gradient descent (Adam) through the pooling, one whole text at a time.

    Both labels weigh the same in the loss; the bias is then moved back to the
    observed share, which keeps the output a probability. One label only, or
    no rows, gives a constant score near the smoothed share.
    """
    random = np.random.default_rng(seed)
    positive = sum(y for _, y in rows)
    prior = (positive + 1) / (len(rows) + 2)
    network = Network(random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), np.zeros(FILTERS), float(np.log(prior / (1 - prior))))
    if positive in (0, len(rows)):
        return network
    network.weights, network.bias = random.normal(0, 0.5, FILTERS), 0.0
    loss_weight = {1: len(rows) / (2 * positive), 0: len(rows) / (2 * (len(rows) - positive))}
    parameters = [network.filters, network.filter_bias, network.weights]
    first, second = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
    bias_first = bias_second = 0.0
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            gradients = [np.zeros_like(p) for p in parameters]
            bias_gradient = 0.0
            members = order[at:at + batch]
            for text, label in (rows[k] for k in members):
                data, starts = as_bytes(text), chunks(text)
                strongest, where = pooled(network, data, starts)
                active = strongest + network.filter_bias
                squashed = np.tanh(np.maximum(active, 0))
                hidden = squashed.mean(axis=0)
                slope = (float(sigmoid(np.array(hidden @ network.weights + network.bias))) - label)
                slope *= loss_weight[label] / len(members)
                back = slope * network.weights / len(starts) * (1 - squashed**2) * (active > 0)
                gradients[2] += slope * hidden
                gradients[1] += back.sum(axis=0)
                bias_gradient += slope
                columns = np.broadcast_to(np.arange(FILTERS), where.shape)
                for k in range(WIDTH):
                    np.add.at(gradients[0][k], (data[where + k], columns), back)
            step += 1
            scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (scale * m / (np.sqrt(v) + 1e-8)).astype(p.dtype)
            bias_first += 0.1 * (bias_gradient - bias_first)
            bias_second += 0.001 * (bias_gradient**2 - bias_second)
            network.bias -= scale * bias_first / (np.sqrt(bias_second) + 1e-8)
    network.bias += float(np.log(prior / (1 - prior)))
    return network


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000) -> Network:
    """Train on at most ``max_rows`` labelled documents (column ``quality``), whole texts."""
    rows = training_rows(docs, labels, "quality", max_rows)
    rows = rows.select("doc_id", F.col("text").cast("binary").alias("text"), "label").toPandas()
    rows = rows.sort_values("doc_id")
    return train([(bytes(t or b""), int(y)) for t, y in zip(rows["text"], rows["label"])])


def score(docs: DataFrame, network: Network, text: str = "text", threshold: float = 0.3,
          keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher means likelier good) and ``predicted`` to every document.

    Null and empty texts are scored as a window of zero bytes. Columns of
    ``docs`` with the names of the new ones are replaced, all others and all
    rows stay.
    """

    def compute(texts: list[bytes]) -> dict:
        return {"score": [probability(network, t) for t in texts]}

    scored = map_texts(docs, text, compute, "score double", keep_text)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
