"""Text quality by compression.

Text compresses better with a dictionary of text like it. Two zstandard
dictionaries are made, one from blocks of good texts and one from blocks of
bad ones. A text is compressed with both; the difference of the two sizes,
divided by the text's own size, tells which it is more like. A logistic curve,
fitted on labelled texts that went into neither dictionary, turns the
difference into the probability that the text is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.lineage import cut_lineage
from lakeload.llm.rows import map_rows

#: Texts are compressed in blocks of so many bytes, so that the dictionary counts from the first to the last.
BLOCK = 4096
#: Bytes of each dictionary, and how hard zstandard tries.
DICTIONARY, LEVEL = 64 << 10, 3
#: Labelled texts of each class that the model learns from, and blocks that a dictionary is made from, at most.
TEXTS, BLOCKS = 10_000, 4_000
#: One labelled text in so many is kept out of the dictionaries, to fit the curve on.
APART = 4


@dataclass(frozen=True)
class Model:
    """The dictionaries of bad and good text (None if either class has no text), and the logistic curve."""

    bad: bytes | None
    good: bytes | None
    slope: float
    start: float

    def score(self, difference: float) -> float:
        """The probability that a text is good whose sizes differ so much."""
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * difference + self.start))))


def blocks(text: str | None) -> list[bytes]:
    """The whole text as bytes, in blocks of nearly equal size."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = -(-len(data) // max(1, -(-len(data) // BLOCK))) or 1
    return [data[k : k + size] for k in range(0, len(data), size)]


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        return b"".join(samples)[-DICTIONARY:]


def _sizer(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False).compress


def _measure(bad: bytes, good: bytes):
    """A function that gives how much smaller a text gets with the good dictionary than with the bad one, by its size."""
    with_bad, with_good = _sizer(bad), _sizer(good)

    def difference(text: str | None) -> float:
        parts = blocks(text)
        return sum(len(with_bad(part)) - len(with_good(part)) for part in parts) / max(1, sum(map(len, parts)))

    return difference


def _curve(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and start of the logistic curve that fits best, held back a little so that it stays finite."""
    x, unit = np.column_stack([differences, np.ones(len(good))]), max(float(np.abs(differences).max(initial=0)), 1e-9)
    x[:, 0] /= unit
    found, held = np.zeros(2), np.array([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(held), x.T @ (good - p) - held * found)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0] / unit), float(found[1])


def _sample(rows: DataFrame, most: int, *key: str) -> list[DataFrame]:
    """Up to ``most`` bad rows and up to ``most`` good ones, chosen by a hash of their key."""
    return [rows.where(F.col("good") == good).orderBy(F.xxhash64(*key), *key).limit(most) for good in (False, True)]


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from ``documents`` (doc_id, text) whose class ``labels`` (doc_id, and the boolean good) tell.

    Rows with a null in one of these columns do not count. Learns from at most TEXTS texts of each class.
    Without texts of both classes every text scores the share of good ones, or 0.5 if there are none at all.
    Other columns are not used.
    """
    bad_ids, good_ids = _sample(labels.select("doc_id", "good").where("doc_id is not null"), TEXTS, "doc_id")
    chosen = cut_lineage(bad_ids.union(good_ids))
    rows = cut_lineage(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id").alias("id"), "text", "good"))
    apart = F.pmod("id", F.lit(APART)) == 0

    def cut():
        return lambda id, text, good: ((id, place, good, part) for place, part in enumerate(blocks(text)))

    parts = map_rows(rows.where(~apart), cut, "id long, place long, good boolean, block binary")
    samples = [[bytes(r["block"]) for r in found.collect()] for found in _sample(parts, BLOCKS, "id", "place")]
    if not all(samples):
        counts = rows.agg(F.count_if("good").alias("good"), F.count("*").alias("all")).first()
        share = (counts["good"] + 0.5) / (counts["all"] + 1)
        return Model(None, None, 0.0, math.log(share / (1 - share)))
    bad, good = map(_dictionary, samples)

    def compare():
        difference = _measure(bad, good)
        return lambda text, good: [(difference(text), good)]

    fitted = map_rows(rows.where(apart).select("text", "good"), compare, "difference double, good boolean").collect()
    return Model(bad, good, *_curve(np.array([r["difference"] for r in fitted]), np.array([r["good"] for r in fitted], float)))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row: how likely its text is good, from 0 to 1.

    Nothing but the text counts. A null or empty text is like neither class and scores the curve's middle.
    """

    def start():
        difference = _measure(model.bad, model.good) if model.bad and model.good else lambda text: 0.0
        return lambda doc_id, text: [(doc_id, model.score(difference(text)))]

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start, "doc_id long, score double")
