"""Repair conversations so that roles alternate: an optional system turn, then user and assistant in turn.

Wagner and Fischer's alignment compares a conversation with alternating role
strings of every length that can still win.  The cheapest repair known so far bounds both these lengths and
Ukkonen's band of cells around the diagonal.  Of equally cheap repairs the one whose audit sorts first wins.

The edits of a turn are K (keep, free), R (new role, 1), D (delete, 2) and I
(insert an empty turn before it, 5).  Blank turns and repeats must be deleted;
a truncated turn that stays costs 5 more.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.common import saved

#: Turns aligned at once; what follows a section counts by its cost for each role before it.
SECTION = 48
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# A turn is one letter: its role, in upper case if truncated, or a digit if it must go.
_MUST_GO = dict(zip("0123", "xsua"))
# What may follow nothing, a system, a user and an assistant turn.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _targets(before: str, length: int) -> list[str]:
    """The role strings of a length that may follow the role ``before``."""
    role, out = _NEXT[before], ""
    while len(out) < length:
        out, role = out + role, _NEXT[role]
    return [out, "s" + out[:-1]] if before == "" and length else [out]


def _distances(turns: str, target: str, last: bool, low: int, high: int) -> list[list[float]]:
    """Cost of turning each end of ``turns`` into each end of ``target``, where the places differ by ``low`` to ``high``."""
    n, m = len(turns), len(target)
    table = [[inf] * (m + 1) for _ in range(n + 1)]
    table[n][m] = 0
    for i in range(n, -1, -1):
        row = table[i]
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            best = row[j]
            # Turns at the end of a section are inserted before the next one.
            if j < m and target[j] != "s" and (i < n or last):
                best = min(best, row[j + 1] + INSERT)
            if i < n:
                best = min(best, table[i + 1][j] + DELETE)
                if j < m:
                    best = min(best, table[i + 1][j + 1] + _stay(turns[i], target[j]))
            row[j] = best
    return table


def _stay(turn: str, role: str) -> float:
    """Cost of letting a turn stand in a place for ``role``."""
    if turn in _MUST_GO:
        return inf
    extra = TRUNCATED if turn.isupper() else 0
    return extra if turn.lower() == role else inf if role == "s" else extra + REROLE


def _trace(turns: str, target: str, table: list[list[float]]) -> str:
    """The first audit, in order of letters, among the cheapest."""
    i = j = 0
    audit = []
    while i < len(turns) or j < len(target):
        left = table[i][j]
        if i < len(turns) and table[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < len(target) and target[j] != "s" and table[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return "".join(audit)


@lru_cache(maxsize=100_000)
def _section(turns: str, before: str, after: tuple[tuple[str, float], ...], last: bool) -> tuple[float, str, str]:
    """Cost to the end of the conversation, audit and last role of the best repair of a section.

    ``after`` has the cost of what follows the section for each last role.
    """
    rest = dict(after)
    least = min(rest.values())
    stay = sum(t not in _MUST_GO for t in turns)
    best, audit, role = inf, "", before

    def bound(length: int) -> float:
        return least + DELETE * max(len(turns) - length, 0) + INSERT * max(length - stay, 0)

    # Lengths go both ways from that of the turns that may stay.
    for step in count():
        lengths = [length for length in {stay - step, stay + step} if length >= 0 and bound(length) <= best]
        if not lengths and step > stay:
            return best, audit, role
        for length in lengths:
            for target in _targets(before, length):
                end = target[-1:] or before
                if rest[end] == inf:
                    continue
                room = best - rest[end]
                shift = len(turns) - length
                # A place off the diagonal costs deletions or insertions before it and after it.
                high = len(turns) if room == inf else int(min(room // DELETE, shift + room // INSERT))
                low = -length if room == inf else int(max(-(room // INSERT), shift - room // DELETE))
                table = _distances(turns, target, last, min(low, 0, shift), max(high, 0, shift))
                cost = table[0][0] + rest[end]
                if cost < inf and cost <= best:
                    found = _trace(turns, target, table)
                    if cost < best or found < audit:
                        best, audit, role = cost, found, end


def repair_roles(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation given by its letters."""
    starts = range(0, len(turns), SECTION) or [0]
    after, found = (("", 0), ("s", inf), ("u", inf), ("a", 0)), []
    for start in reversed(starts):
        part = turns[start : start + SECTION]
        befores = ("",) if start == 0 else ("", "s", "u", "a")
        options = {before: _section(part, before, after, start == starts[-1]) for before in befores}
        after = tuple((before, option[0]) for before, option in options.items())
        found.append(options)
    role, audits = "", []
    for options in reversed(found):
        _, audit, role = options[role]
        audits.append(audit)
    return int(after[0][1]), "".join(audits)


def _edits(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Place and new role of every turn of the repaired conversation; an inserted one has no place."""
    out, at, before = [], 0, ""
    for edit in audit:
        if edit == "K":
            before = turns[at].lower()
            out.append((at, None))
        elif edit in "RI":
            before = _NEXT[before]
            out.append((at if edit == "R" else None, ROLES[before]))
        at += edit != "I"
    return out


def number(turns: DataFrame, id_col: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns in order, saved with ``place``, their place in the whole table.

    A conversation's turns follow each other by turn (nulls first), then role and text.
    Null roles and texts are empty.
    """
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    ordered = rows.repartitionByRange("conversation", "turn").sortWithinPartitions("conversation", "turn", "role", "text")
    return saved(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def _last_character() -> Column:
    return F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)


def audit(numbered: DataFrame) -> DataFrame:
    """Faults and the best repair of every conversation of :func:`number`.

    Returns conversation, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose
    roles may not follow each other), cost, audit and ``turns``: place and new role
    of every turn that the repaired conversation has.

    Turns are spread by place, so that one long conversation is no single task;
    only a letter for each turn of a conversation comes together.
    """
    same = F.sha2(F.concat_ws("\0", "role", "text"), 256)
    firsts = numbered.groupBy("conversation", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = _last_character()
    rows = numbered.select("conversation", "turn", "place", F.substring("role", 1, 1).alias("initial"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open"))
    rows = rows.join(firsts, "place", "left")
    duplicate = F.col("new").isNull() & ~F.col("blank")
    truncated = F.col("new").isNotNull() & ~F.col("blank") & F.col("open")
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("blank") | duplicate, F.translate(kind, "xsua", "0123")).when(truncated, F.upper(kind)).otherwise(kind)
    flags = {"blank": F.col("blank"), "duplicate": duplicate, "truncated": truncated}
    marked = rows.select("conversation", "place", letter.alias("letter"), *(flag.cast("long").alias(name) for name, flag in flags.items()))
    ordered = F.sort_array(F.collect_list(F.struct("place", "letter")))
    parts = marked.groupBy("conversation", F.shiftright("place", 8).alias("part")).agg(ordered.alias("own"), *(F.sum(c).alias(c) for c in flags))
    parts = parts.withColumn("own", F.struct(F.col("own.place")[0].alias("first"), F.array_join("own.letter", "").alias("letters")))
    whole = parts.groupBy("conversation").agg(F.sort_array(F.collect_list("own")).alias("parts"), *(F.sum(c).alias(c) for c in flags))
    gaps = numbered.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    whole = whole.join(gaps.withColumnRenamed("conversation", "_other"), F.expr("conversation <=> _other")).select("conversation", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *flags, "parts")

    out = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))
    schema = ", ".join(f"`{n}` {k}" for n, k in whole.dtypes if n != "parts") + ", illegal long, cost long, audit string, turns array<struct<place:long,role:string>>"

    def run(batches):
        for batch in batches:
            rows = []
            for parts in batch.column(batch.num_columns - 1).to_pylist():
                letters = "".join(part["letters"] for part in parts)
                places = [part["first"] + i for part in parts for i in range(len(part["letters"]))]
                roles = [_MUST_GO.get(t, t.lower()) for t in letters]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                cost, edits = repair_roles(letters)
                turns = [{"place": None if at is None else places[at], "role": role} for at, role in _edits(letters, edits)]
                rows.append((illegal, cost, edits, turns))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), out))]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "illegal", "cost", "audit", "turns"])

    return whole.mapInArrow(run, schema)


def repaired(numbered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, position from 0, role and text."""
    kept = audits.select("conversation", F.posexplode("turns").alias("position", "own")).select("conversation", "position", "own.place", F.col("own.role").alias("new_role"))
    given = numbered.select("place", "role", "text")
    named = kept.filter("place is not null").join(given, "place").select("conversation", "position", F.coalesce("new_role", "role").alias("role"), "text")
    added = kept.filter("place is null").select("conversation", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return named.unionByName(added)
