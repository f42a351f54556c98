"""Byte-level BPE encoding and decoding.

A segment tree over the byte positions of a piece holds, at each node, the
smallest (rank, position) among the adjacent pairs below it. The root is the
leftmost pair of lowest rank; merging it changes the pairs of its two live
neighbours, each a point update along one path of the tree. A piece of n
bytes so takes O(n log n), also when it is one very long run of letters.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.pieces import Known, split
from lakeload.llm.rows import map_rows

_NONE = 1 << 62  # no pair here
_FAN = 16  # children of a node of the tree


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encodes text to token ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.digits = {rank: str(rank) for rank in self.tokens}
        self.known = Known(self.encode_piece)

    def __reduce__(self):
        return Coder, (self.ranks,)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.known.__getitem__, split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data, ranks = piece.encode("utf-8", "surrogatepass"), self.ranks
        if data in ranks:
            return (ranks[data],)
        return tuple(ranks[token] for token in merge(data, ranks))


def merge(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of one piece, merging the leftmost pair of lowest rank until none is left."""
    n, find = len(data), ranks.get
    pairs = [_NONE] * n  # the tree's leaves: rank * n + i orders by rank, then by position
    for i in range(n - 1):
        rank = find(data[i : i + 2])
        if rank is not None:
            pairs[i] = rank * n + i
    levels, top = [], pairs
    while len(top) > _FAN:
        above = [min(top[i : i + _FAN]) for i in range(0, len(top), _FAN)]
        levels.append((top, above))
        top = above  # the children of the root, whose value is their minimum

    def refresh(i: int) -> None:
        for below, above in levels:
            i //= _FAN
            above[i] = min(below[i * _FAN : (i + 1) * _FAN])

    after = list(range(1, n + 2))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token before it starts
    while (least := min(top)) < _NONE:
        i = least % n
        gone = after[i]
        end = after[i] = after[gone]
        pairs[gone] = pairs[i] = _NONE
        if end < n:
            before[end] = i
            rank = find(data[i : after[end]])
            if rank is not None:
                pairs[i] = rank * n + i
        left = before[i]
        if left >= 0:
            rank = find(data[left:end])
            pairs[left] = _NONE if rank is None else rank * n + left
        if levels:
            for block in {max(left, 0) // _FAN, i // _FAN, gone // _FAN}:
                refresh(block * _FAN)
    out, i = [], 0
    while i < n:
        out.append(data[i : after[i]])
        i = after[i]
    return out


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Columns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes). A null text counts as
    empty: no tokens, digests of nothing. Rows keep their doc_id, null or
    repeated; other columns are not used.
    """
    coder = documents.sparkSession.sparkContext.broadcast(Coder(read_ranks(ranks_path)))

    def start():
        own = coder.value  # kept by the worker between tasks, with the pieces it knows

        def each(doc_id, text):
            ids = own.encode(text or "")
            listed = ",".join(map(own.digits.__getitem__, ids)).encode()
            yield doc_id, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

        return each

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
