"""Repairing conversations: the cheapest edits that make roles alternate again.

Turns may be blank, repeated, cut short or out of order of roles. A repaired
conversation has an optional system turn, then user and assistant in turn, and
ends with the assistant. Turns are kept, deleted, given another role or
inserted, each at a cost, and the cheapest edits win.

What an edit costs depends only on a turn's role and fault, so a conversation
is a string of a few symbols, and many conversations share the same pieces.
Re-Pair finds them: it names the most frequent pair of neighbouring symbols,
again and again, over all conversations. Each symbol and each name has one
transfer matrix in min-plus algebra: the least cost from every state of the
conversation to every other, with the edits as a rope that shares its parts.
Matrices of names are products of those of their two halves, computed once and
used by every conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
#: Turns of a conversation are turned into symbols in parts of this many.
PART = 4096
#: States by the last role so far: none, system, user, assistant.
STATES = range(4)
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ROLES = {2: "user", 3: "assistant"}
#: Symbol of a turn that has to go. Others are the role's initial, or x, as a capital if the text is cut short.
GONE = "-"
_NO = float("inf")

Rope = str | tuple  # text, or two ropes that stand one after the other


@dataclass
class Ways:
    """The cheapest edits from one state to each state: costs, how their texts compare, and the texts."""

    cost: list[float]
    order: list[tuple]
    rope: list[Rope | None]


def _ranked(cost: list[float], order: list[tuple], rope: list[Rope | None]) -> Ways:
    """Replace the keys by ranks, so that they stay small however long the ropes get."""
    rank = {key: (i,) for i, key in enumerate(sorted(k for c, k in zip(cost, order) if c < _NO))}
    return Ways(cost, [rank.get(k, ()) for k in order], rope)


def _joined(ways: Ways, matrix: list[Ways]) -> Ways:
    """The edits of ``ways``, then those of ``matrix``; among equal costs the text that sorts first.

    No text of ``ways`` begins another: they edit the same turns, and the last
    letter always edits a turn. So their order settles that of the joined texts.
    """
    cost, order, rope = [_NO] * 4, [()] * 4, [None] * 4
    for end in STATES:
        found = [(ways.cost[k] + matrix[k].cost[end], ways.order[k] + matrix[k].order[end], k) for k in STATES if ways.cost[k] + matrix[k].cost[end] < _NO]
        if found:
            cost[end], order[end], k = min(found)
            rope[end] = (ways.rope[k], matrix[k].rope[end]) if ways.rope[k] else matrix[k].rope[end]
    return _ranked(cost, order, rope)


def _inserted(start: int) -> dict[int, int]:
    """How many inserted turns lead from a state to each other state."""
    reached, now = {start: 0}, start
    for n in (1, 2):
        now = 3 if now == 2 else 2
        reached.setdefault(now, n)
    return reached


def _symbol_matrix(symbol: str) -> list[Ways]:
    """The matrix of a single turn; inserted turns stand before it."""
    role, late = symbol.lower(), CUT_SHORT * symbol.isupper()
    rows = []
    for start in STATES:
        best: dict[int, tuple[float, str]] = {}
        for state, n in _inserted(start).items():
            edits = [(state, DELETE, "D")]
            if symbol != GONE:
                edits += [(end, late, "K") for at, end in _AFTER.get(role, {}).items() if at == state]
                edits += [(end, REROLE + late, "R") for to in "ua" for at, end in _AFTER[to].items() if at == state]
            for end, cost, edit in edits:
                best[end] = min(best.get(end, (_NO, "")), (cost + INSERT * n, "I" * n + edit))
        rows.append(_ranked([best.get(e, (_NO, ""))[0] for e in STATES], [(best.get(e, (_NO, ""))[1],) for e in STATES], [best.get(e, (_NO, None))[1] for e in STATES]))
    return rows


SYMBOLS = (*"suaxSUAX", GONE)


def name_of(rule: int) -> str:
    """The symbol that stands for the pair of a rule."""
    return chr(0x100 + rule)


def matrices(rules: list[str]) -> dict[str, list[Ways]]:
    """The matrix of every symbol and every rule, from the bottom up."""
    out = {symbol: _symbol_matrix(symbol) for symbol in SYMBOLS}
    for i, (left, right) in enumerate(rules):
        out[name_of(i)] = [_joined(ways, out[right]) for ways in out[left]]
    return out


def compressed(symbols: str, rules: Iterable[str]) -> str:
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, name_of(i))
    return symbols


def frequent_pairs(sequences: DataFrame, *, passes: int = 12) -> list[str]:
    """Re-Pair's rules over all ``sequences`` (``symbols``, ``times``), each a pair of symbols.

    Each pass counts the pairs of neighbours and names the most frequent ones. Pairs of one pass have no symbol in
    common, so naming one leaves the counts of the others true. At most ``passes`` times half the alphabet's size
    reach the driver.
    """
    rules: list[str] = []
    for _ in range(passes):

        def count(batches: Iterator[pd.DataFrame], known: tuple[str, ...] = tuple(rules)) -> Iterator[pd.DataFrame]:
            seen: Counter[str] = Counter()
            for batch in batches:
                for symbols, times in zip(batch["symbols"], batch["times"]):
                    for a, b in pairwise(compressed(symbols, known)):
                        seen[a + b] += times
            yield pd.DataFrame({"pair": list(seen), "times": list(seen.values())}).astype({"pair": "str", "times": "int64"})

        pairs = sequences.mapInPandas(count, "pair string, times long").groupBy("pair").agg(F.sum("times").alias("times"))
        used: set[str] = set()
        for row in pairs.where("times > 1").orderBy(F.desc("times"), "pair").limit(64).collect():
            if not used & set(row.pair):
                rules.append(row.pair)
                used |= set(row.pair)
        if not used:
            break
    return rules


def spelled(rope: Rope | None) -> str:
    out, rest = [], [rope or ""]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            rest += (part[1], part[0])
    return "".join(out)


def cheapest(parts: Iterable[str], table: dict[str, list[Ways]]) -> tuple[int, str]:
    """Cost and edits of a conversation whose compressed symbols come in ``parts``."""
    ways = Ways([0, _NO, _NO, _NO], [(0,), (), (), ()], [""] + [None] * 3)
    for part in parts:
        ways = reduce(_joined, (table[symbol] for symbol in part), ways)
    ends = {0: 0, 3: 0, 2: 1, 1: 2}  # turns still to insert
    cost = {k: ways.cost[k] + INSERT * n for k, n in ends.items()}
    least = min(cost.values())
    return int(least), min(spelled(ways.rope[k]) + "I" * ends[k] for k in STATES if cost[k] == least)


_BLANKS = " \t\n\x0b\x0c\r"
#: Spark sorts nulls first.
_IN_ORDER = ("turn", "role", "start", "key")


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with the keys that order turns of the same number and role: how the text starts, then its hash."""
    return rows.withColumn("start", F.substring("text", 1, 32)).withColumn("key", F.md5("text"))


def turn_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, at, turn, fault, illegal, next_number, symbol`` for every row of ``rows`` (``conv_id, turn, role, text``).

    ``at`` is the row's place in its conversation: by turn, null first, then by role and text. ``fault`` is the first
    that applies: blank (a null text too), duplicate (role and text stood before), truncated (no full stop,
    exclamation or question mark at the end). ``illegal`` marks a role that may not follow the one before.
    """
    whole = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS))
    own = F.when(whole == "", "blank").when(~F.right(whole, F.lit(1)).isin(".", "!", "?"), "truncated")
    turns = _keyed(rows.select("conv_id", "turn", "role", "text")).select("conv_id", "turn", "role", "start", "key", own.alias("own"))
    order = Window.partitionBy("conv_id").orderBy(*_IN_ORDER)
    turns = turns.select(
        "*",
        (F.row_number().over(order) - 1).alias("at"),
        F.lag("role").over(order).alias("last_role"),
        F.lag("turn").over(order).alias("last_turn"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("at")) > 1
    turns = turns.withColumn("fault", F.when(F.col("own") == "blank", "blank").when(again, "duplicate").otherwise(F.col("own")))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    pair = F.concat(F.coalesce(F.left("last_role", F.lit(1)), F.lit("")), initial)
    return turns.select(
        "conv_id",
        "at",
        "turn",
        "fault",
        ((F.col("at") > 0) & ~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("next_number"),
        F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol).alias("symbol"),
    )


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows in batches that stay small with long texts too."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == most or chars > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _streamed(table: DataFrame, work, columns: str) -> DataFrame:
    """Pass each partition's rows, in order, through the generator ``work``; ``columns`` follow ``conv_id`` in its rows."""
    id_type = table.schema["conv_id"].dataType.simpleString()
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def rows() -> Iterator[tuple]:
            yield from zip(*(c.to_pylist() for c in first.columns))
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        yield from _batches(work(rows()), pa.schema([("conv_id", first.schema.field("conv_id").type), *fields]))

    return table.mapInArrow(run, f"conv_id {id_type}, {columns}")


def repair_plans(turns: DataFrame) -> DataFrame:
    """``conv_id, cost, audit``: the cheapest edits of every conversation of ``turn_faults``, one letter each.

    Letters are K for keep, R for another role, D for delete and I for insert; of equally cheap edits, those whose
    letters sort first. A conversation's symbols are read in parts, so a very long one needs no more memory than its
    result.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    symbols = F.array_join(F.array_sort(F.collect_list(F.struct("at", "symbol")))["symbol"], "")
    parts = turns.groupBy("conv_id", F.floor(F.col("at") / PART).alias("part")).agg(symbols.alias("symbols")).checkpoint()
    rules = frequent_pairs(parts.groupBy("symbols").agg(F.count("*").alias("times")).checkpoint())

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        table = matrices(rules)
        for conv_id, parts in groupby(rows, key=lambda r: r[0]):
            yield conv_id, *cheapest((compressed(r[2], rules) for r in parts), table)

    return _streamed(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), plan, "cost long, audit string")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come first, to its turns as they pass."""

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            state = 3 if state == 2 else 2
            yield conv_id, at, _ROLES[state], "", "I"
            at += 1

    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        audit, at, state = next(turns)[2], 0, 0
        for _, _, _, role, text in turns:
            yield from inserted()
            edit = audit[at]
            if edit != "D":
                state = (3 if state == 2 else 2) if edit == "R" else _AFTER[role[0]][state]
                yield conv_id, at, _ROLES[state] if edit == "R" else role, text, edit
            at += 1
        yield from inserted()


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, at, role, text, edit``, with ``at`` rising in each.

    ``edit`` is K, R or I, and ``at`` the place of that edit in the audit. A conversation's turns lie together and in
    order; they pass one by one, so none has to fit into memory whole.
    """
    none = F.lit(None)
    rows = rows.select("conv_id", F.lit(1).alias("kind"), none.cast("string").alias("audit"), "role", "text", "turn")
    plans = plans.select("conv_id", F.lit(0).alias("kind"), "audit", none.cast("string").alias("role"), none.cast("string").alias("text"), none.cast(rows.schema["turn"].dataType).alias("turn"))
    both = _keyed(plans.unionAll(rows).repartition("conv_id")).sortWithinPartitions("conv_id", "kind", *_IN_ORDER)
    return _streamed(both.select("conv_id", "kind", "audit", "role", "text"), _edited, "at long, role string, text string, edit string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of ``repaired_turns``: the hash of its lines ``role:text``."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda r: r[0]):
            seen = sha256()
            for i, (_, role, text) in enumerate(turns):
                seen.update(f"{chr(10) * (i > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield conv_id, seen.hexdigest()

    return _streamed(turns.select("conv_id", "role", "text"), digest, "repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every ``conv_id`` of ``conversations``, whether or not it has ``rows``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``. ``gaps`` counts
    the missing turn numbers. A conversation without rows has no faults, no edits and the hash of an empty text.
    """
    turns = turn_faults(rows).checkpoint()
    plans = repair_plans(turns).checkpoint()
    digests = conversation_digests(repaired_turns(rows, plans))
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("next_number"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    out = conversations.select("conv_id").distinct()
    for part in (faults, plans, digests):
        part = part.withColumnRenamed("conv_id", "of_conv")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").drop("of_conv")
    return out.select(
        "conv_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
