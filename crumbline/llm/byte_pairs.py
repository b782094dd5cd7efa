"""Byte-level byte-pair encoding and decoding from a file of token ranks.

A rank file lists the bytes of each token with its rank.  The tokenizers
library works on characters instead, one for each byte, so the ranks are
turned into its vocabulary and merges: a token may be made from any two
tokens whose bytes it joins, in the order of the ranks.  A piece of text that
is a token as a whole is taken as such, without merging.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tokens import worker_encoder

# The usual split of byte-level tokenizers: contractions, then words, numbers and other signs with the space before.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 signs for themselves, the rest from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def parse_ranks(ranks: str) -> dict[bytes, int]:
    """Tokens by their bytes from lines of base64 and rank."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def tokenizer_from_ranks(ranks: dict[bytes, int], split: str = SPLIT) -> str:
    """The JSON of a tokenizers library tokenizer that encodes by ``ranks``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    signs = byte_characters()
    named = {token: "".join(signs[byte] for byte in token) for token in ranks}
    merges = [
        (named[token[:cut]], named[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {named[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(split), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id; ids that no token has stand for no bytes."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def character_ends(text: str, ids: bytes, table: list[bytes]) -> np.ndarray:
    """For each token, how many characters of ``text`` have begun by its end.

    Neighbouring tokens with the same number share a character whose bytes
    were split between them.
    """
    starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    begun = np.concatenate([[0], np.cumsum(starts)])
    sizes = np.fromiter((len(table[i]) for i in np.frombuffer(ids, "<u4")), np.int64)
    return begun[np.cumsum(sizes)]


def decode_ids(ids: bytes, table: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for, joined before anything reads them as text."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_bytes(documents: DataFrame, ranks: dict[bytes, int], offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every document's whole ``text``.

    With ``offsets``, ``character_ends`` says where in the text each token
    ends.  With ``decoded``, the ids are decoded again in the same pass, so
    that a round trip needs one Python worker a core.  A null text is an
    empty one and has no ids; repeated rows are encoded each; further columns
    are left out.
    """
    tokenizer_json, table = tokenizer_from_ranks(ranks), token_table(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            ids = [encoder.encode(text) for text in texts]
            columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())}
            if offsets:
                columns["character_ends"] = pa.array([character_ends(*x, table) for x in zip(texts, ids)], pa.list_(pa.int64()))
            if decoded:
                columns["decoded"] = pa.array([decode_ids(x, table) for x in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = "doc_id long, ids binary" + ", character_ends array<long>" * offsets + ", decoded binary" * decoded
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, kind)


def decode_bytes(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the bytes that the ids stand for.

    Characters split between tokens come back whole.  Null ids decode to no
    bytes.
    """
    table = token_table(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(ids.as_py() or b"", table) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
