"""Repairing conversations: the cheapest edits that make turns alternate, and what was wrong before.

A whole conversation is an optional system turn and then pairs of a user and
an assistant turn, or nothing at all.  Its turns are aligned to the string of
roles of every length that could still be cheapest (Wagner-Fischer); the best
cost so far bounds both the lengths and the band of cells to fill (Ukkonen).
Of equally cheap edits, those whose audit, a string of one letter for each
edit, sorts first are taken.

Only role and fault of a turn matter for its edits, two characters, so a
conversation travels as a short string while its texts stay where they are.
Long conversations are aligned in blocks of turns, once for each role that may
come before a block, and the blocks' results are joined exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.scratch import written
from crumbline.operators.ids import assign_dense_ids

# Edits by their letters in an audit, and what each costs.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_COST = 1  # for a truncated turn that stays

ROLES = {"s": "system", "u": "user", "a": "assistant"}
NEXT_TO = ("su", "ua", "au")
# The edits that complete a conversation after its last role; nothing at all is complete.
CLOSING = {"": "", "s": "ua", "u": "a", "a": ""}
BLOCK_TURNS = 8

SPACE = " \t\n\x0b\x0c\r"


def align_turns(turns: str, roles: str, most: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that give ``turns`` these ``roles``, or None above a cost of ``most``.

    ``turns`` has two characters for each turn: the role's initial and the
    fault.  No insertion follows the last turn.
    """
    n, m, beyond = len(turns) // 2, len(roles), most + 1
    left = [[beyond] * (m + 1) for _ in range(n + 1)]
    left[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost and the cell that follows, in the order of the letters."""
        yield DELETE, COSTS[DELETE], i + 1, j
        if j == m:
            return
        role, fault = turns[2 * i : 2 * i + 2]
        if roles[j] != "s":
            yield INSERT, COSTS[INSERT], i, j + 1
        if fault in "bd":
            return
        cut = CUT_COST * (fault == "t")
        if role == roles[j]:
            yield KEEP, COSTS[KEEP] + cut, i + 1, j + 1
        elif roles[j] != "s":
            yield REROLE, COSTS[REROLE] + cut, i + 1, j + 1

    for i in reversed(range(n)):
        first, last = max(0, i - most // COSTS[DELETE]), min(m, i + most // COSTS[INSERT])
        for j in range(last, first - 1, -1):
            left[i][j] = min(cost + left[a][b] for _, cost, a, b in edits(i, j))
    if left[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n:
        letter, i, j = next((e, a, b) for e, cost, a, b in edits(i, j) if cost + left[a][b] == left[i][j])
        audit.append(letter)
    return left[0][0], "".join(audit)


class Repairer:
    """Finds the edits of conversations; patterns of turns that come again are looked up."""

    def __init__(self, remembered: int = 100_000) -> None:
        self._limit = remembered
        self._known: dict[tuple[str, str], dict[str, tuple[int, str, str]]] = {}

    def _block(self, turns: str, before: str) -> dict[str, tuple[int, str, str]]:
        """Cost, audit and roles of the best edits of a block after the role ``before``, by the last role then."""
        found = self._known.get((turns, before))
        if found is not None:
            return found
        n, gone, found = len(turns) // 2, sum(fault in "bd" for fault in turns[1::2]), {}

        def at_least(length: int) -> int:
            return COSTS[DELETE] * max(gone, n - length) + COSTS[INSERT] * max(0, length - (n - gone))

        everything = COSTS[DELETE] * n + 2 * COSTS[INSERT]  # inserting up to any role and deleting all turns
        lengths = sorted((length for length in range(3 * n + 3) if at_least(length) <= everything), key=at_least)
        for opening in ("", "s") if not before else ("",):
            alternating = opening + ("au" if before == "u" else "ua") * (2 * n + 2)
            for length in lengths:
                if length < len(opening):
                    continue
                roles = alternating[:length]
                last = roles[-1:] or before
                most = found[last][0] if last in found else everything
                aligned = align_turns(turns, roles, most) if at_least(length) <= most else None
                if aligned and (last not in found or aligned < found[last][:2]):
                    found[last] = (*aligned, roles)
        if len(self._known) >= self._limit:
            self._known.clear()
        self._known[turns, before] = found
        return found

    def repair(self, turns: str) -> tuple[int, str, str]:
        """Cost, audit and roles of the cheapest edits that make a whole conversation."""
        size = 2 * BLOCK_TURNS
        blocks = [turns[i : i + size] for i in range(0, len(turns), size)]
        rest = [{last: COSTS[INSERT] * len(closing) for last, closing in CLOSING.items()}]
        for block in reversed(blocks[1:]):
            after = rest[-1]
            rest.append({
                before: min(cost + after[last] for last, (cost, _, _) in self._block(block, before).items()) for before in CLOSING
            })
        total, before, audit, roles = 0, "", [], []
        for block in blocks:
            after, options = rest.pop(), self._block(block, before)
            least = min(cost + after[last] for last, (cost, _, _) in options.items())
            # Audits of one block hold as many turns each, so none begins with another and the first to sort wins.
            edits, given, cost, before = min(
                (edits, given, cost, last) for last, (cost, edits, given) in options.items() if cost + after[last] == least
            )
            total += cost
            audit.append(edits)
            roles.append(given)
        closing = CLOSING[before]
        return total + COSTS[INSERT] * len(closing), "".join(audit) + INSERT * len(closing), "".join(roles) + closing


def _bare(text: Column) -> Column:
    """``text`` without white space at its end."""
    return F.rtrim(text, F.lit(SPACE))


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, numbered without gaps in ``place``: by ``turn``, null first, then role and text."""
    plain = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    return assign_dense_ids(
        plain, ["conv_id", "turn", "role", "text"], "place", cache_input=False, range_by=["conv_id", "turn", "role"]
    )


def find_faults(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place`` and ``code`` of every numbered turn: its role's initial and its first fault.

    The faults are ``b``, blank; ``d``, role and text seen earlier in the
    conversation; ``t``, truncated, the text ends without ``.``, ``!`` or
    ``?``; and ``.`` for none.  Roles other than the three have ``-``.
    """
    text = _bare(F.col("text"))
    marked = numbered.select(
        "conv_id", "turn", "place", "role", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.when(text == "", "b").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".").alias("fault"),
    )
    same = ["conv_id", "role", "digest"]
    repeated = marked.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    initial, fault = F.left("role", F.lit(1)), F.col("fault")
    code = F.concat(
        F.when(initial.isin(*ROLES), initial).otherwise("-"),
        F.when((fault != "b") & (F.col("place") > F.col("first")), "d").otherwise(fault),
    )
    return marked.join(repeated, same, "left").select("conv_id", "turn", "place", code.alias("code"))


_JUDGED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"


def _judge(turns: Column) -> Column:
    @F.pandas_udf(_JUDGED)
    def judge(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repairer = Repairer()
        for column in columns:
            rows = []
            for turns in column:
                initials, faults = turns[::2], turns[1::2]
                illegal = sum(a + b not in NEXT_TO for a, b in zip(initials, initials[1:]))
                rows.append((*map(faults.count, "bdt"), illegal, *repairer.repair(turns)))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in _JUDGED.split(", ")])

    return judge(turns)


def audit_conversations(faults: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """One row per conversation of ``find_faults``: its gaps and faults and the edits that repair it.

    ``gaps`` counts the numbers missing between the smallest and the largest
    ``turn``; ``illegal`` the neighbours whose roles can't follow each other;
    ``audit`` has a letter for each edit, ``roles`` the initials of the
    repaired turns, and ``first`` is the place of the first turn.
    """
    # Gathered in pieces, so that no task holds more than two characters a turn of a long conversation.
    in_piece = F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda turn: turn.code)
    pieces = faults.groupBy("conv_id", F.floor(F.col("place") / piece_turns).alias("piece")).agg(
        F.min("place").alias("first"), F.array_join(in_piece, "").alias("codes")
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("piece", "codes"))), lambda piece: piece.codes)
    whole = pieces.groupBy("conv_id").agg(F.min("first").alias("first"), F.array_join(in_order, "").alias("turns"))
    numbers = faults.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    return whole.withColumn("judged", _judge(F.col("turns"))).join(numbers, "conv_id").select("conv_id", "first", "gaps", "judged.*")


def repaired_turns(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id``, ``step`` from 0, ``edit``, ``role`` and ``text``; inserted ones are empty."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, first, audit, roles in zip(*(column.to_pylist() for column in batch.columns)):
                edits = np.frombuffer(audit.encode(), "S1")
                places = first - 1 + np.cumsum(edits != INSERT.encode())
                stays = edits != DELETE.encode()
                edits, places = edits[stays].astype(str), places[stays]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(edits), conv_id)), pa.array(np.arange(len(edits))), pa.array(edits, pa.string()),
                    pa.array(places, pa.int64(), mask=edits == INSERT), pa.array([ROLES[role] for role in roles], pa.string()),
                ], ["conv_id", "step", "edit", "place", "given"])

    laid = audits.select(F.col("conv_id").cast("long"), "first", "audit", "roles").where("audit <> ''").mapInArrow(
        lay_out, "conv_id long, step long, edit string, place long, given string"
    )
    texts = numbered.select("place", "role", "text")
    return laid.join(texts, "place", "left").select(
        "conv_id", "step", "edit", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("given")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the hex digest of its ``role:text`` lines in order, read one at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if running is None or conv_id != open_id:
                    if running is not None:
                        done.append((open_id, running.hexdigest()))
                    open_id, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text.as_py()}".encode())
            yield _digests(done)
        if running is not None:
            yield _digests([(open_id, running.hexdigest())])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Gaps, faults, the audit of edits with its cost and a digest of the repaired turns, for every conversation in ``turns``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  A null role or text is an empty one, a null ``turn`` comes first,
    turns of one number go by role and text, and rows that repeat count each.
    A conversation of which nothing stays has the digest of an empty text.
    """
    numbered = number_turns(turns)
    # Written, since both the edits and the report read it.
    audits = written(audit_conversations(find_faults(numbered)), "audits")
    digests = digest_turns(repaired_turns(numbered, audits))
    return audits.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
