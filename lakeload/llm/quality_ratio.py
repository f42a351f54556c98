"""Quality rules: repetition counts, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed byte n-grams are counted: one over trusted
documents, one over the whole raw corpus. A document's score is the mean log
ratio of the two over its n-grams, so its length does not matter. Scores below a
fixed threshold reject it: most of its n-grams are then much rarer in trusted text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.rows import map_rows

GRAM = 4  # bytes
BUCKETS = 1 << 17
#: Mean log ratio below which a document is rejected.
THRESHOLD = -0.7
#: Added to every count, so that grams not seen in either corpus say nothing.
PRIOR = 2.0
#: Trusted documents counted for the target at most, those whose ids have the smallest hashes.
TRUSTED = 50_000
_CHUNK = 1 << 20  # bytes of text hashed at a time

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_SPACES = " \t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def buckets(data: bytes):
    """The bucket of every n-gram of a text, in arrays for one chunk of it after the other."""
    for start in range(0, len(data) - GRAM + 1, _CHUNK):
        raw = np.frombuffer(data, np.uint8, min(_CHUNK + GRAM - 1, len(data) - start), start).astype(np.uint32)
        n = len(raw) - GRAM + 1
        gram = raw[:n] | raw[1 : n + 1] << 8 | raw[2 : n + 2] << 16 | raw[3 : n + 3] << 24
        yield (gram * np.uint32(2654435761)) >> np.uint32(15)


def gram_counts(texts: DataFrame) -> DataFrame:
    """trusted, bucket and n: how often each n-gram bucket occurs in the texts with either mark.

    ``texts`` has the columns text and trusted. Each task adds up its own rows
    first and gives each bucket at most once for either mark.
    """

    def run(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1).to_pylist()):
                for found in buckets(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    if len(found) < 4096:
                        np.add.at(totals[int(trusted)], found, 1)
                    else:
                        totals[int(trusted)] += np.bincount(found, minlength=BUCKETS)
        mark, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(mark == 1), pa.array(bucket, pa.int64()), pa.array(totals[mark, bucket])], ["trusted", "bucket", "n"])

    parts = texts.select("text", "trusted").mapInArrow(run, "trusted boolean, bucket long, n long")
    return parts.groupBy("trusted", "bucket").agg(F.sum("n").alias("n"))


def log_ratios(texts: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in trusted texts over that in all texts; BUCKETS numbers."""
    rows = gram_counts(texts).toArrow()  # at most two rows for each bucket
    bucket, n, trusted = (rows[c].to_numpy() for c in ("bucket", "n", "trusted"))
    target, raw = np.full(BUCKETS, PRIOR), np.full(BUCKETS, PRIOR)
    trusted = trusted.astype(bool)
    target[bucket[trusted]] += n[trusted]
    np.add.at(raw, bucket, n)
    if not trusted.any():
        return np.zeros(BUCKETS, np.float32)  # nothing is trusted, so nothing can be told apart
    return np.log((target / target.sum()) / (raw / raw.sum())).astype(np.float32)


def score(data: bytes, ratios: np.ndarray) -> float:
    """Mean log ratio over the text's n-grams; 0 if it has none."""
    total, n = 0.0, 0
    for found in buckets(data):
        total += float(ratios[found].sum(dtype=np.float64))
        n += len(found)
    return total / n if n else 0.0


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in windows of WINDOW words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = (window * _MIX) ^ (window >> np.uint64(29)) ^ each[k : k + n]
    _, index, times = np.unique(window, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[index] > 1)
    if not len(starts):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at space and \\t to \\r alone
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _ratios(documents: DataFrame, trusted_ids: DataFrame):
    """The log ratios of ``documents``, sent to all tasks."""
    chosen = trusted_ids.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED).withColumn("trusted", F.lit(True))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = texts.join(F.broadcast(chosen), "doc_id", "left").fillna({"trusted": False})
    return documents.sparkSession.sparkContext.broadcast(log_ratios(marked))


def verdict(text: str, ratios: np.ndarray, threshold: float = THRESHOLD) -> tuple:
    """The counts of ``measure``, whether the base rules fail, whether the text is kept, and its score."""
    counts = measure(text)
    failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
    mean = score(text.encode("utf-8", "surrogatepass"), ratios)
    return *counts, failed, not failed and mean >= threshold, mean


def judge(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Counts, score and verdict of every document.

    Columns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score. A document fails the base rules
    with under 20 words, or if over 30 % of its words repeat in windows of
    eight; else it is kept unless its score is below THRESHOLD.
    ``trusted_ids`` has the doc_id of trusted documents; if there are none,
    every score is 0. A null text counts as empty. Rows keep their doc_id,
    null or repeated; other columns are not used.
    """
    sent = _ratios(documents, trusted_ids)
    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    lambda: lambda doc_id, text: ((doc_id, *verdict(text or "", sent.value)),),
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, score double")


def keep_good(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    sent = _ratios(documents, trusted_ids)

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: verdict(text or "", sent.value)[6]).astype(bool)

    return documents.where(kept(F.col("text").cast("string")))
