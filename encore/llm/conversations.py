"""Repair of damaged conversations: the cheapest edits that make the roles alternate again.

A conversation may open with a system turn; then user and assistant take turns, and the assistant has the last word.
A turn is blank, a duplicate of an earlier one, truncated, or sound. Every turn is kept (K), deleted (D) or given
another role (R), and empty turns may be inserted (I). The letters of all edits in order are the conversation's audit.

First the cost to the end is worked out for every turn and every role that may have come before it. Edits that lie on
a cheapest way lead from node to node; of several, the one with the smallest letter counts. An edit leads from a node
to one other node only, so this first letter already ranks all longer audits. The audits of all conversations are then
read off together: pointers over 1, 2, 4, 8, ... edits are made by following the last ones twice, and each doubling
fills in as many letters as are known.

Only marks of a few bytes per turn are sorted to find the edits, spread over all tasks however long a conversation is;
one conversation's marks (two bytes per turn) then meet in one row, as its audit must. Texts are shuffled once, and
stream past their audit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import stored

#: Cost of each edit, and what keeping or re-labelling a truncated turn adds.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: What has come before: nothing, a system turn, a user turn, an assistant turn.
_NEXT = np.array([2, 2, 3, 2])
#: By role (s, u, a, other): what a kept turn leads to from each of these; -1 where it may not stand.
_KEEP = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
_FAR = 2**60
_ROLES = np.full(256, 3)
_ROLES[list(b"sua")] = 0, 1, 2
_LETTERS = np.frombuffer(b"DIKR", np.uint8)
_BLANKS = " \t\n\x0b\f\r"


def cheapest_edits(roles: bytes, faults: bytes, lengths: list[int]) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of some conversations, given one after the other.

    ``roles`` has the first letter of every turn's role, ``faults`` a ``b``, ``d`` or ``t`` where it is blank, a
    duplicate or truncated. Of equally cheap audits the first in alphabetical order is taken.
    """
    role, fault = _ROLES[np.frombuffer(roles, np.uint8)], np.frombuffer(faults, np.uint8)
    gone, cut = (fault == ord("b")) | (fault == ord("d")), (fault == ord("t")) * TRUNCATED
    n = np.array(lengths, np.int64)
    first = np.cumsum(n) - n
    start = (first + np.arange(len(n))) * 4
    follow, letter = np.arange((len(role) + len(n)) * 4), np.zeros((len(role) + len(n)) * 4, np.uint8)
    left, costs = np.zeros(len(follow), np.int64), np.full((len(n), 4), _FAR)
    longest_first = np.argsort(-n, kind="stable")
    reached = np.searchsorted(-n[longest_first], -np.arange(n.max(initial=-1) + 1), side="right")
    for back, live in enumerate(longest_first[:k] for k in reached):
        at = (start[live] + 4 * (n[live] - back))[:, None] + np.arange(4)
        options = np.full((4, len(live), 4), _FAR)
        target = np.stack([at + 4, at - np.arange(4) + _NEXT, at, at - np.arange(4) + 4 + _NEXT])
        if back:
            turn, after = first[live] + n[live] - back, costs[live]
            keep = _KEEP[role[turn]]
            free = np.where(gone[turn], _FAR, cut[turn])[:, None]
            options[0] = after + DELETE
            options[2] = np.where(keep >= 0, np.take_along_axis(after, np.maximum(keep, 0), 1), _FAR) + free
            options[3] = after[:, _NEXT] + REROLE + free
            target[2] = at - np.arange(4) + 4 + keep
            cost = known = options.min(0)
        else:
            cost = known = np.broadcast_to([0, _FAR, _FAR, 0], at.shape)
        for _ in range(2):
            cost = np.minimum(known, cost[:, _NEXT] + INSERT)
        options[1] = cost[:, _NEXT] + INSERT
        best = (options == cost).argmax(0)
        going = (options == cost).any(0)
        follow[at] = np.where(going, np.take_along_axis(target, best[None], 0)[0], at)
        letter[at] = _LETTERS[best]
        left[at] = np.where(going & (best != 1), left[follow[at]] + 1, 0)
        for _ in range(2):
            left[at] = np.where(going & (best == 1), left[follow[at]] + 1, left[at])
        costs[live] = cost

    length = left[start]
    begin = np.cumsum(length) - length
    path, place = np.repeat(start, length), np.arange(length.sum()) - np.repeat(begin, length)
    span = 1
    while span < length.max(initial=0):
        new = np.flatnonzero((place >= span) & (place < 2 * span))
        path[new] = follow[path[new - span]]
        follow, span = follow[follow], 2 * span
    text = letter[path].tobytes().decode()
    return costs[:, 0], [text[a : a + k] for a, k in zip(begin.tolist(), length.tolist())]


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with defined role and text, and two hashes of the text that put equal turns side by side."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("mark2"),
    )


_ORDER = ["conv_id", "turn", "role", "mark", "mark2"]
_PIECE = "at long, roles string, faults string, low long, high long, numbers long"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row per batch and conversation: their roles and faults, and what is known of their numbers."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, turn = batch.column(0).to_pylist(), batch.column(1)
        new = np.array([True] + [a != b for a, b in zip(ids, ids[1:])])
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(ids))
        known, number = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
        fresh = known.copy()
        fresh[1:] &= new[1:] | ~known[:-1] | (number[1:] != number[:-1])
        # nulls come first: the smallest number follows them, the largest ends the piece
        low = np.minimum(at + np.add.reduceat((~known).astype(int), at), ends - 1)
        roles, faults = ("".join(batch.column(k).to_pylist()) for k in (2, 3))
        spans = list(zip(at.tolist(), ends.tolist()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(at)), batch.column(4).take(pa.array(at)),
                pa.array([roles[a:b] for a, b in spans]), pa.array([faults[a:b] for a, b in spans]),
                turn.take(pa.array(low)), turn.take(pa.array(ends - 1)), pa.array(np.add.reduceat(fresh.astype(int), at)),
            ],
            ["conv_id", *(x.split()[0] for x in _PIECE.split(", "))],
        )


_REPORT = "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, faults, gaps = [], [], []
        for pieces in batch.column(1).to_pylist():
            roles.append("".join(p["roles"] for p in pieces))
            faults.append("".join(p["faults"] for p in pieces))
            dated = [p for p in pieces if p["high"] is not None]
            again = sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
            gaps.append(dated[-1]["high"] - dated[0]["low"] + 1 - sum(p["numbers"] for p in dated) + again if dated else 0)
        costs, audits = cheapest_edits("".join(roles).encode(), "".join(faults).encode(), [len(r) for r in roles])
        legal = [sum(r.count(pair) for pair in ("su", "ua", "au")) for r in roles]
        columns = [[len(r) for r in roles], gaps, *([f.count(k) for f in faults] for k in "bdt"), [max(len(r) - 1, 0) - k for r, k in zip(roles, legal)], costs.tolist()]
        names = [x.split()[0] for x in _REPORT.split(", ")]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(audits, pa.string())], ["conv_id", *names])


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults, and the cheapest repair.

    ``turns``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` (role and text seen earlier), ``truncated``
    (does not end with ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit``. Turns are taken by number, null first, then by role and text; repeated rows are duplicates
    of the first. A null role or text counts as one blank; a null ``conv_id`` is one conversation. An empty table gives
    no rows. Other columns are ignored.
    """
    ends = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(ends == "", "b").when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.when(F.col("role").rlike("^[sua]"), F.left("role", F.lit(1))).otherwise("-")
    facts = stored(_marked(turns).select(*_ORDER, fault.alias("fault"), initial.alias("initial"), F.monotonically_increasing_id().alias("row")), "turns")

    same = ["conv_id", "role", "mark", "mark2"]
    seen = facts.where("fault != 'b'").groupBy(*[F.col(c).alias(f"{c}_") for c in same])
    seen = seen.agg(F.min(F.struct("turn", "row"))["row"].alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = [facts[c].eqNullSafe(seen[f"{c}_"]) for c in same]
    again = F.col("first").isNotNull() & (F.col("first") != F.col("row")) & (F.col("fault") != "b")
    judged = stored(facts.join(seen, equal, "left").select(*_ORDER, "row", "initial", F.when(again, "d").otherwise(F.col("fault")).alias("fault")), "faults")

    kind = _type_of(turns, "conv_id")
    in_order = judged.repartitionByRange(*_ORDER, "row").sortWithinPartitions(*_ORDER, "row")
    in_order = in_order.select("conv_id", F.col("turn").cast("long").alias("turn"), "initial", "fault", F.monotonically_increasing_id().alias("at"))
    pieces = in_order.mapInArrow(_pieces, f"conv_id {kind}, {_PIECE}")
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*pieces.columns[1:]))).alias("pieces"))
    return whole.mapInArrow(_report, f"conv_id {kind}, {_REPORT}")


def _type_of(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def repair(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, turn, role, text`` and the ``edit`` that each went through.

    ``audited`` is what `audits` returned for the same turns. Inserted turns have no number and no text. All turns of a
    conversation follow each other in one partition, in order; a conversation without a turn left has no rows.
    """
    nothing = {"turn": "long", "role": "string", "text": "string", "mark": "long", "mark2": "long"}
    said = _marked(turns).withColumns({"turn": F.col("turn").cast("long"), "audit": F.lit(None).cast("string")})
    plans = audited.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()], "audit")
    rows = said.unionByName(plans).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    return rows.select("conv_id", "turn", "role", "text", "audit").mapInArrow(_apply, f"conv_id {_type_of(turns, 'conv_id')}, turn long, role string, text string, edit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, last = None, "", 0, ""

    def insert(out: list) -> None:
        nonlocal at, last
        while at < len(audit) and audit[at] == "I":
            last = "assistant" if last == "u" else "user"
            out.append((conv, None, last, "", "I"))
            at, last = at + 1, last[0]

    for batch in batches:
        out: list[tuple] = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[4] is not None:
                # the turns of the conversation before are over
                insert(out)
                conv, audit, at, last = row[0], row[4], 0, ""
                continue
            insert(out)
            edit, at = audit[at], at + 1
            if edit != "D":
                role = row[2] if edit == "K" else "assistant" if last == "u" else "user"
                out.append((conv, row[1], role, row[3], edit))
                last = role[0]
        yield _rows(out, batch.schema.field(0).type)
        kind = batch.schema.field(0).type
    out = []
    insert(out)
    if out:
        yield _rows(out, kind)


def _rows(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], ["conv_id", "turn", "role", "text", "edit"])
