"""Repair the structure of conversations: an optional system turn, then questions and answers in turn.

Each turn is kept, given the other role or deleted, and empty turns may be inserted. The cheapest
edits are a shortest path over a lattice of (turn, state of the conversation). An auction finds it:
every node has a price, a path from the origin bids for its next node, grows while prices
agree and shrinks while it raises them. All arcs of all shortest paths are tight then, that is, the price of
their node equals their cost and the next price. Tight arcs are followed in the order of their letters.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

KEEP, RENAME, DELETE, INSERT = "KRDI"
#: What the edits cost; a truncated turn that stays costs TRUNCATED besides.
COSTS = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, ASKED, ANSWERED = range(4)
#: The role that comes next in each state, and the state that it leads to.
NEXT = {START: ("u", ASKED), SYSTEM: ("u", ASKED), ASKED: ("a", ANSWERED), ANSWERED: ("u", ASKED)}
#: What a conversation that stops in each state still lacks: nothing, two turns, one turn, nothing.
LACKS = [0, 2 * COSTS[INSERT], COSTS[INSERT], 0]
#: Turns whose prices are settled together. Those behind them are settled already.
WINDOW = 8
BLANK = r"\x20\x09-\x0D"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Conversations whose edits a task remembers; most have one of a few shapes.
CACHE = 1 << 15
#: Rows and characters that go back to Spark at once.
BATCH, BATCH_CHARS = 10_000, 1 << 20


def _after(state: int, mark: str) -> int | None:
    """The state that a kept turn leads to, if its role may stand there."""
    if state == START and mark in "sS":
        return SYSTEM
    role, after = NEXT[state]
    return after if mark.lower() == role else None


def _arcs(state: int, mark: str) -> list[tuple[str, int, int, int]]:
    """Edits at a turn as (letter, turns used up, next state, cost), in the order of their letters."""
    after = NEXT[state][1]
    arcs = [(INSERT, 0, after, COSTS[INSERT]), (DELETE, 1, state, COSTS[DELETE])]
    if mark != "-":
        extra = TRUNCATED if mark.isupper() else 0
        arcs.append((RENAME, 1, after, COSTS[RENAME] + extra))
        if (kept := _after(state, mark)) is not None:
            arcs.append((KEEP, 1, kept, COSTS[KEEP] + extra))
    return sorted(arcs)


#: A mark is the initial of a turn's role (x for others), a capital if the text is truncated, or "-" if the turn must go.
ARCS = {(state, mark): _arcs(state, mark) for state in range(4) for mark in "suaxSUAX-"}


def _auction(marks: str, prices: list[list[int]], origin: tuple[int, int], goal: int) -> None:
    """Raise prices until that of ``origin`` is its distance from the end; those of turn ``goal`` are so already."""
    path = [origin]
    while path[-1][0] < goal:
        turn, state = path[-1]
        bid, used, after = min((cost + prices[turn + used][after], -used, after) for _, used, after, cost in ARCS[state, marks[turn]])
        if prices[turn][state] < bid:
            prices[turn][state] = bid
            if len(path) > 1:
                path.pop()
        else:
            path.append((turn - used, after))


def _trace(marks: str, prices: list[list[int]], origin: tuple[int, int], goal: int) -> tuple[str, int]:
    """The least letters of tight arcs from ``origin`` to turn ``goal``, and the state reached there."""
    def tight(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
        return iter([(letter, turn + used, after) for letter, used, after, cost in ARCS[state, marks[turn]]
                     if prices[turn][state] == cost + prices[turn + used][after]])

    # Prices off the shortest paths may be too low, so an arc into such a node leads nowhere.
    seen, letters, ways = {origin}, [], [tight(*origin)]
    while True:
        step = next(ways[-1], None)
        if step is None:
            ways.pop()
            letters.pop()
        elif step[1] == goal:
            return "".join([*letters, step[0]]), step[2]
        elif step[1:] not in seen:
            seen.add(step[1:])
            letters.append(step[0])
            ways.append(tight(*step[1:]))


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the first in ASCII order.

    ``marks`` has one letter for each turn, see ``ARCS``. Time grows in proportion to its length.
    """
    n = len(marks)
    prices = [[0] * 4 for _ in range(n)] + [LACKS]
    begins = range(0, n, WINDOW)
    for begin in reversed(begins):
        goal = min(begin + WINDOW, n)
        floor = min(prices[goal])
        for turn in range(begin, goal):
            prices[turn] = [floor] * 4
        for state in range(4) if begin else [START]:
            _auction(marks, prices, (begin, state), goal)
    letters, state = [], START
    for begin in begins:
        part, state = _trace(marks, prices, (begin, state), min(begin + WINDOW, n))
        letters.append(part)
    return prices[0][START], "".join(letters) + INSERT * (LACKS[state] // COSTS[INSERT])


def apply_edits(letters: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) of a conversation's turns after the edits."""
    state = START
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        system = letter == KEEP and state == START and role.startswith("s")
        initial, after = ("s", SYSTEM) if system else NEXT[state]
        yield role if letter == KEEP else ROLES[initial], text
        state = after


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most BATCH rows and, unless one row is longer, BATCH_CHARS characters in the last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= BATCH or size >= BATCH_CHARS:
            yield pa.record_batch(list(zip(*held)), schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema)


def _stream(df: DataFrame, convert: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """Apply a function from rows to rows to every partition."""
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(convert(_rows(batches)), arrow), schema)


def _turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))


def _audit(rows: Iterator[tuple]) -> Iterator[tuple]:
    solve = lru_cache(CACHE)(cheapest_edits)
    for conv, turns in groupby(rows, itemgetter(0)):
        marks, faults = array("u"), Counter()
        before = least = last = None
        numbers = illegal = 0
        for _, number, initial, fault in turns:
            if number is not None and number != last:
                least, last, numbers = number if least is None else least, number, numbers + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            mark = initial if initial in {"s", "u", "a"} else "x"
            marks.append("-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark)
        cost, letters = solve(marks.tounicode())
        yield (conv, last - least + 1 - numbers if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters)


def audit_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    One row for each value of ``conv``, null included, with the counts gaps (numbers missing between the least
    and the greatest turn), blank, duplicate and truncated (turns by their first fault) and illegal (neighbours
    whose roles may not follow each other), and with cost and audit (one letter for each edit: Keep, Rerole,
    Delete, Insert). A null role or text counts as one space. Turns without a number come first; those of
    the same number are taken in the order of role and text. An empty table has no conversations. A task reads
    a conversation turn by turn and holds one letter for each, as the audit does.
    """
    # The window needs whole conversations, as the audit does, so it adds no shuffle.
    same = Window.partitionBy("conv", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{BLANK}]"), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{BLANK}]*\z"), "truncated"))
    marked = (_turns(turns, conv, turn, role, text).repartition("conv").withColumn("nth", F.row_number().over(same))
              .sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text", "nth")
              .select("conv", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))
    schema = StructType([StructField(conv, turns.schema[conv].dataType), *(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType())])
    return _stream(marked, _audit, schema)


def _repaired(turns: DataFrame, conv: str, turn: str, role: str, text: str, convert: Callable, fields: list[StructField]) -> DataFrame:
    """Rows made by ``convert`` from each conversation's audit row and repaired turns."""
    audits = audit_conversations(turns, conv, turn, role, text)
    names = audits.columns[1:]
    heads = audits.select(F.col(conv).alias("conv"), F.struct(*names).alias("head"))
    # Before its turns comes the row with what to do to them.
    both = heads.unionByName(_turns(turns, conv, turn, role, text), allowMissingColumns=True)
    ordered = both.repartition("conv").sortWithinPartitions("conv", F.col("head").isNull(), F.asc_nulls_first("turn"), "role", "text")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            head = next(group)[1]
            yield from convert(key, head, apply_edits(head["audit"], (row[2:] for row in group)))

    return _stream(ordered.select("conv", "head", "role", "text"), run, StructType([StructField(conv, turns.schema[conv].dataType), *fields]))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of every conversation, numbered from 0 in ``turn``; see ``audit_conversations``.

    Conversations of which nothing is left have no rows. Other columns are left out, since inserted turns have none.
    """
    def convert(key, head: dict, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        for place, (name, words) in enumerate(repaired):
            yield key, place, name, words

    return _repaired(turns, conv, turn, role, text, convert, [StructField(turn, LongType()), StructField(role, StringType()), StructField(text, StringType())])


def digest_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The audit of every conversation, and ``repaired_sha256`` over its repaired turns.

    These are put as ``role:text`` and joined by line feeds. The digest shows whether two runs, or two
    copies of a corpus, repaired a conversation alike.
    """
    def convert(key, head: dict, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest, gap = hashlib.sha256(), ""
        for name, words in repaired:
            digest.update(f"{gap}{name}:{words}".encode("utf-8", "surrogatepass"))
            gap = "\n"
        yield key, *head.values(), digest.hexdigest()

    fields = [*(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType()), StructField("repaired_sha256", StringType())]
    return _repaired(turns, conv, turn, role, text, convert, fields)
