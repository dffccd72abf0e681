"""Chat transcripts repaired to legal turn order at least cost, and rendered for training."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecast.sources.tables import materialize

# A conversation may open with a system turn; then user and assistant alternate and the assistant has the last word.
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
LAST = "assistant"
NEVER = float("inf")


@dataclass(frozen=True)
class Repair:
    """Costs of the repairs, and the marks that open and close a rendered turn."""

    merge: float = 1.0
    relabel: float = 2.0
    insert: float = 3.0
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"


@dataclass(frozen=True)
class Move:
    """One way to place a turn after `state`: empty turns put before it, the role it gets, whether it
    is appended to the turn before."""

    cost: float
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


def _paths(state: str) -> dict[str, tuple[str, ...]]:
    """For every role, the fewest empty turns that make it legal after `state`."""
    found: dict[str, tuple[str, ...]] = {}
    edge: list[tuple[str, tuple[str, ...]]] = [(state, ())]
    while edge:
        at, passed = edge.pop(0)
        for role in NEXT[at]:
            if role not in found:
                found[role] = passed
                edge.append((role, (*passed, role)))
    return found


def moves(state: str, role: str | None, repair: Repair) -> list[Move]:
    """Every way to place a turn of `role` (one unknown to the automaton must be relabelled) after `state`."""
    found = []
    for new, inserted in _paths(state).items():
        relabel = 0.0 if new == role else repair.relabel
        found.append(Move(relabel + repair.insert * len(inserted), new, inserted))
    if state != "start":
        found.append(Move(repair.merge + (0.0 if state == role else repair.relabel), state, merged=True))
    return found


def _ending(state: str, repair: Repair) -> tuple[float, tuple[str, ...]]:
    """Cost and empty turns that close a conversation after `state`."""
    if state == LAST:
        return 0.0, ()
    missing = (*_paths(state)[LAST], LAST)
    return repair.insert * len(missing), missing


def _forward(roles: list[str | None], entry: dict[str, float], repair: Repair) -> tuple[list[dict], dict[str, float]]:
    """For every turn and role it can get, the cheapest way there; and the costs after the last turn.

    Of equally cheap ways the first in the order of states and moves is kept.
    """
    options = {(s, r): moves(s, r, repair) for s in STATES for r in set(roles)}
    costs, steps = entry, []
    for role in roles:
        reached: dict[str, tuple[float, str, Move]] = {}
        for state in STATES:
            if state in costs:
                for move in options[state, role]:
                    cost = costs[state] + move.cost
                    if cost < reached.get(move.role, (NEVER,))[0]:
                        reached[move.role] = (cost, state, move)
        steps.append(reached)
        costs = {s: r[0] for s, r in reached.items()}
    return steps, costs


def _back(steps: list[dict], state: str) -> tuple[str, list[Move]]:
    """The state before the first turn, and the moves, of the way that leads to `state`."""
    chosen = []
    for reached in reversed(steps):
        _, state, move = reached[state]
        chosen.append(move)
    return state, chosen[::-1]


def _last_state(costs: dict[str, float], repair: Repair) -> str:
    return min(costs, key=lambda s: (costs[s] + _ending(s, repair)[0], STATES.index(s)))


def best_moves(roles: list[str | None], entry: dict[str, float], leave: str | None, repair: Repair) -> list[Move]:
    """Cheapest moves through `roles`, given what each state before them costs; to state `leave`, or to
    the cheapest legal end if it is None."""
    steps, costs = _forward(roles, entry, repair)
    return _back(steps, leave or _last_state(costs, repair))[1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int | None], list[dict]]]:
    """The turns of each conversation, or of its part in one stored partition, under (partition, conversation)."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for part, turns in groupby(rows, key=lambda r: (r["part"], r["conversation"])):
        yield part, list(turns)


def repair_chats(turns: DataFrame, repair: Repair = Repair()) -> DataFrame:
    """Repair every conversation to a legal order of roles at least total cost, and render it.

    turns: (conv_id, turn, role, text). Each turn keeps its role, is relabelled, is appended to the
    turn before, or has empty turns put before it. Returns one row per input turn, in order of
    `place` within its conversation: conv_id, place, turn, role, new_role, merged, inserted (empty
    turns before it) and `rendered`. The rendered pieces of a conversation, joined in that order,
    are its training text; marks that occur in a turn's own text are disarmed by a space.

    Turns are ordered by turn, role and text; null comes first. A null or unknown role must be
    relabelled, a null text is empty, turns without a conversation id form one conversation, and
    repeated rows are turns of their own. Other columns are ignored.

    Rows are sorted over the cluster, so a conversation of any length is dealt over many tasks.
    Where one crosses a border between tasks, its parts are first summed up as tables of least costs
    from state to state (a few small rows per task), from which each part's first and last state follow.
    """
    spark = turns.sparkSession
    order = ["conversation", "turn", "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).withColumn("salt", F.monotonically_increasing_id())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A column says where each row was stored, as whoever reads the result may deal the partitions anew.
    dealt = rows.repartitionByRange(tasks, *order, "salt").sortWithinPartitions(*order, "salt")
    placed = materialize(dealt.withColumn("part", F.spark_partition_id()))

    # What each state costs before a conversation's part in a task, then which state its way leaves the part in.
    entries: dict[tuple[int, int | None], dict[str, float]] = {}

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, None
        for last in _conversations(batches):
            first = first or last
        found = [] if first is None else [first] if first[0] == last[0] else [first, last]
        rows = []
        for (task, conversation), turns_ in found:
            roles, known = [t["role"] for t in turns_], entries.get((task, conversation))
            for state in STATES:
                # First all ways from each state; once the costs before the part are known, the way back from each.
                steps, costs = _forward(roles, known or {state: 0.0}, repair)
                ends = costs if known is None else {_back(steps, state)[0]: 0.0} if state in costs else {}
                rows += [{"task": task, "conversation": conversation, "state": state, "other": s, "cost": c} for s, c in ends.items()]
        yield pa.RecordBatch.from_pylist(rows, BORDER)

    def summed() -> dict[int | None, dict[int, dict[str, dict[str, float]]]]:
        """Border tables by conversation and task, of conversations in more than one task."""
        found: dict = {}
        columns = "task int, conversation long, state string, other string, cost double"
        for r in placed.select("part", "conversation", "role").mapInArrow(borders, columns).collect():
            found.setdefault(r["conversation"], {}).setdefault(r["task"], {}).setdefault(r["state"], {})[r["other"]] = r["cost"]
        return {c: dict(sorted(parts.items())) for c, parts in found.items() if len(parts) > 1}

    ends: dict[int | None, str] = {}
    leaves: dict[tuple[int, int | None], str | None] = {}
    for conversation, parts in summed().items():
        costs = {"start": 0.0}
        for task, table in parts.items():
            entries[task, conversation] = costs
            costs = {t: min(costs[s] + table[s][t] for s in costs if t in table[s]) for t in {t for s in costs for t in table[s]}}
        ends[conversation] = _last_state(costs, repair)
    if entries:
        for conversation, parts in summed().items():
            state = ends[conversation]
            for task in reversed(parts):
                leaves[task, conversation] = state
                (state,) = parts[task][state]
            leaves[max(parts), conversation] = None

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for part, turns_ in _conversations(batches):
            out += _render(turns_, entries.get(part, {"start": 0.0}), leaves.get(part), part[0], repair)
            if len(out) > 5000:
                yield pa.RecordBatch.from_pylist(out, OUTPUT)
                out = []
        yield pa.RecordBatch.from_pylist(out, OUTPUT)

    return placed.mapInArrow(
        rendered,
        "conv_id long, place long, turn long, role string, new_role string, merged boolean, inserted int, rendered string",
    )


BORDER = pa.schema(
    [("task", pa.int32()), ("conversation", pa.int64()), ("state", pa.string()), ("other", pa.string()), ("cost", pa.float64())]
)
OUTPUT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("new_role", pa.string()),
        ("merged", pa.bool_()),
        ("inserted", pa.int32()),
        ("rendered", pa.string()),
    ]
)


def _render(
    turns: list[dict], entry: dict[str, float], leave: str | None, task: int, repair: Repair
) -> list[dict]:
    """The turns of one conversation, or of its part in one task, with their share of the rendered text."""
    marks = re.compile("|".join(re.escape(m.split("{")[0].strip()) for m in (repair.opening, repair.closing)))
    steps, costs = _forward([t["role"] for t in turns], entry, repair)
    state, chosen = _back(steps, leave or _last_state(costs, repair))
    out = []
    for place, (turn, move) in enumerate(zip(turns, chosen)):
        text = marks.sub(lambda m: m[0][0] + " " + m[0][1:], turn["text"] or "")
        if move.merged:
            piece = "\n" + text
        else:
            piece = "" if state == "start" else repair.closing
            piece += "".join(repair.opening.format(role=r) + repair.closing for r in move.inserted)
            piece += repair.opening.format(role=move.role) + text
        state = move.role
        out.append(
            {
                "conv_id": turn["conversation"],
                "place": (task << 32) + place,
                "turn": turn["turn"],
                "role": turn["role"],
                "new_role": move.role,
                "merged": move.merged,
                "inserted": len(move.inserted),
                "rendered": piece,
            }
        )
    if leave is None:
        missing = _ending(state, repair)[1]
        out[-1]["rendered"] += repair.closing + "".join(repair.opening.format(role=r) + repair.closing for r in missing)
        out[-1]["inserted"] += len(missing)
    return out
