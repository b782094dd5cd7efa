"""Packing tokenized documents into sequences of one length with little padding.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own: documents longer than a sequence are cut into full
sequences and a rest, and the rests go first-fit decreasing into bins.  A
tournament tree over the free room of the bins finds the first bin with
enough room in logarithmic time.  Bins beyond the fewest that could hold the
group are then emptied again, the emptiest first, and their pieces are cut to
fill the gaps of the others, so that a group wastes less than one sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tokens import NO_ID


class Piece(NamedTuple):
    """``length`` ids of one document from ``start`` on."""

    document: int
    start: int
    length: int


class RoomTree:
    """The free room of ``n`` equal bins; each inner node holds the most room below it."""

    def __init__(self, n: int, capacity: int) -> None:
        self._leaves = 1 << max(0, n - 1).bit_length()
        self._most = [capacity] * (2 * self._leaves)

    def take_first(self, size: int) -> int:
        """Take ``size`` from the first bin that has so much room, and return its number."""
        node = 1
        while node < self._leaves:
            node *= 2
            node += self._most[node] < size
        bin_number = node - self._leaves
        self._most[node] -= size
        while node > 1:
            node //= 2
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
        return bin_number


def pack_lengths(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces; every id of every document lies in exactly one piece."""
    full = [
        [Piece(i, start, capacity)]
        for i, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    rests = [Piece(i, length - length % capacity, length % capacity) for i, length in enumerate(lengths)]
    rests = sorted((p for p in rests if p.length), key=lambda p: (-p.length, p.document))
    bins: list[list[Piece]] = []
    tree = RoomTree(len(rests), capacity)
    for piece in rests:
        chosen = tree.take_first(piece.length)
        if chosen == len(bins):
            bins.append([])
        bins[chosen].append(piece)
    return full + _close_gaps(bins, capacity)


def _close_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Empty the bins that need not be, and cut their pieces into the gaps of the others."""
    filled = sorted(bins, key=lambda b: -sum(p.length for p in b))
    fewest = -(-sum(p.length for b in bins for p in b) // capacity)
    kept, loose = filled[:fewest], [p for b in filled[fewest:] for p in b]
    for sequence in kept:
        room = capacity - sum(p.length for p in sequence)
        while loose and room:
            document, start, length = loose.pop()
            taken = min(room, length)
            sequence.append(Piece(document, start, taken))
            room -= taken
            if taken < length:
                loose.append(Piece(document, start + taken, length - taken))
    return kept


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_sequences(
    tokens: DataFrame, n_groups: int, capacity: int = 4096, id_bytes: int = 4, seed: int = 7
) -> DataFrame:
    """One row per piece of the documents in ``tokens`` (``doc_id``, ``ids`` binary).

    ``sequence_id`` names the sequence and ``offset`` the piece's place in
    it, without gaps.  ``n_groups`` should grow with the number of documents:
    a group is packed in one task's memory.  Rows that repeat a ``doc_id``
    are packed each; a document without ids has no piece; one without a
    ``doc_id`` is packed like any other.
    """
    if not 0 < capacity:
        raise ValueError("capacity must be positive")

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "ids"], ignore_index=True)
        doc_ids, ids = group["doc_id"].tolist(), group["ids"].tolist()
        lengths = [len(x) // id_bytes for x in ids]
        rows = []
        for number, sequence in enumerate(pack_lengths(lengths, capacity)):
            offset = 0
            for document, start, length in sequence:
                part = ids[document][start * id_bytes : (start + length) * id_bytes]
                rows.append((doc_ids[document], start, length, part, lengths[document], (key[0] << 32) + number, offset))
                offset += length
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    group_of = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_groups)).alias("_group")
    # A null among a group's ids would turn the others into floats.
    whole = tokens.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "ids", group_of)
    packed = whole.groupBy("_group").applyInPandas(pack, PIECES)
    return packed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def groups_for(documents: DataFrame, documents_per_group: int = 3000) -> int:
    """A number of packing groups that keeps their size steady as the table grows."""
    return documents.count() // documents_per_group + 1
