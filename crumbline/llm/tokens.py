"""Encoding whole texts with a ``tokenizers`` tokenizer, word by word.

Rare words dominate the time of a byte-pair encoder, and common ones come
back in every document.  ``WordwiseEncoder`` therefore cuts each text before
its runs of white space, has the tokenizer encode every distinct piece once,
and puts the ids of a text together from those of its pieces.  The result
equals encoding the whole text for every tokenizer whose pre-tokenizer never
joins characters before a run of white space with that run; the byte-level
and the word-end tokenizers this library is used with are of that kind.
Where a tokenizer drops white space, the pieces are the bare words.  If all it
does to Latin letters is to spell each in its own way, words of such letters go
straight to its model.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode's White_Space property has it: without U+001C to U+001F.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# The signs that ``str.split`` takes for white space though Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# What a cached piece takes beside its characters and ids: two objects and a place in the table.
_ENTRY_BYTES = 180
# A word of Latin letters, with a space before it or not, and the signs after it; an apostrophe may begin a part of its own.
_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")

# Stands for a missing ``doc_id`` where only 64-bit integers fit.
NO_ID = -(1 << 63)


def read_tokenizer(folder: str | None, file_name: str) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    Drivers read the file and send its text (a few MB at most) with the job,
    so that executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


class WordwiseEncoder:
    """Encodes texts into little-endian unsigned ids, ``id_bytes`` bytes each.

    ``cache_bytes`` bounds the memory: once half of it is full, a new half is
    begun, and the pieces of the one before that did not come back are
    forgotten.  That costs time and never changes a result.
    """

    def __init__(self, tokenizer_json: str, id_bytes: int = 4, cache_bytes: int = 128 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._limit, self._used = cache_bytes // 2, 0
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        bare, spaced = (self._tokenizer.encode(text, add_special_tokens=False).ids for text in ("a b", "\n a\u2003 b "))
        self._drops_space = bare == spaced
        self._model, self._spelling = self._tokenizer.model, self._latin_spelling()

    def _latin_spelling(self) -> dict[int, str] | None:
        """How the model gets each Latin letter and the space before a word, or None if words of them may reach it cut or changed in other ways."""
        tokenizer = self._tokenizer
        normalizer, cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = any(_WORD.search(token.content) and not token.special for token in tokenizer.get_added_tokens_decoder().values())
        if not cutter or tokenizer.truncation or tokenizer.padding or added:
            return None
        signs = [chr(code) for code in range(33, 256)]
        letters = "".join(sign for sign in signs if _WORD.fullmatch(sign))
        marks = "".join(sign for sign in signs if _WORD.fullmatch("a" + sign) and sign not in letters)

        def parts(text: str) -> list[str]:
            return [part for part, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        spelling = {ord(letter): "".join(parts(letter)) for letter in " " + letters}
        whole = all(parts(word + marks) == [word.translate(spelling), marks] for word in (letters, " " + letters))
        return spelling if whole else None

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null and empty texts have none."""
        text = text or ""
        pieces = text.split() if self._drops_space and not any(sign in text for sign in _SEPARATORS) else _PIECE.findall(text)
        found = list(map(self._cache.get, pieces))
        if None in found:
            if self._used > self._limit:
                self._older, self._cache, self._used = self._cache, {}, 0
                found = [None] * len(pieces)
            self._learn({piece for piece, ids in zip(pieces, found) if ids is None})
            found = map(self._cache.__getitem__, pieces)
        return b"".join(found)

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: those that begin where a text may be cut as one text, the others each alone."""
        known = self._older.keys() & pieces
        for piece in known:
            self._keep_one(piece, self._older[piece])
        pieces -= known
        if self._spelling:
            pieces = self._learn_words(pieces)
        gap = " " if self._drops_space else ""
        joined = [piece for piece in pieces if (gap or piece[0] in " \n") and not piece.isspace()]
        if joined:
            ends = np.cumsum([len(piece) + len(gap) for piece in joined])
            encoding = self._tokenizer.encode(gap.join(joined), add_special_tokens=False)
            starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding.offsets))
            ids = np.array(encoding.ids, self._dtype)
            cuts = np.searchsorted(starts, ends) * self._dtype.itemsize
            self._keep(joined, ids.tobytes(), [0, *cuts.tolist()])
        for piece in pieces.difference(joined):
            self._keep_one(piece, self._as_bytes(self._tokenizer.encode(piece, add_special_tokens=False).ids))

    def _learn_words(self, pieces: set[str]) -> set[str]:
        """Encode the words of Latin letters among new pieces by the model alone; returns the other pieces."""
        words, ids, cuts, others = [], [], [0], set()
        for piece in pieces:
            word = _WORD.fullmatch(piece)
            if not word:
                others.add(piece)
                continue
            letters, marks = word.groups()
            ids += [token.id for token in self._model.tokenize(letters.translate(self._spelling))]
            if marks:
                ids += [token.id for token in self._model.tokenize(marks)]
            words.append(piece)
            cuts.append(len(ids) * self._dtype.itemsize)
        self._keep(words, self._as_bytes(ids), cuts)
        return others

    def _as_bytes(self, ids: Sequence[int]) -> bytes:
        return np.array(ids, self._dtype).tobytes()

    def _keep_one(self, piece: str, ids: bytes) -> None:
        self._cache[piece] = ids
        self._used += len(piece) + len(ids) + _ENTRY_BYTES

    def _keep(self, pieces: Sequence[str], ids: bytes, cuts: Sequence[int]) -> None:
        for piece, start, end in zip(pieces, cuts, cuts[1:]):
            self._cache[piece] = ids[start:end]
        self._used += sum(map(len, pieces)) + len(ids) + _ENTRY_BYTES * len(pieces)


def worker_encoder(tokenizer_json: str, id_bytes: int = 4) -> WordwiseEncoder:
    """This worker process's encoder; the tasks that it runs one after another share the cache of pieces."""
    shared = sys.modules.setdefault("crumbline_encoders", types.ModuleType("crumbline_encoders"))
    key = (hash(tokenizer_json), id_bytes)
    if getattr(shared, "key", None) != key:
        shared.key, shared.encoder = key, WordwiseEncoder(tokenizer_json, id_bytes)
    return shared.encoder


def encode_documents(documents: DataFrame, tokenizer_json: str, end_id: int | None = None, id_bytes: int = 4) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned) of every document's whole ``text``.

    ``end_id`` is appended to each document when given; a null text is an
    empty one.  Repeated rows are encoded once each and further columns are
    left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json, id_bytes)
        end = b"" if end_id is None else end_id.to_bytes(id_bytes, "little")
        for batch in batches:
            ids = [encoder.encode(text.as_py()) + end for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
