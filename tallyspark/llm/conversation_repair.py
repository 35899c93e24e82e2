"""Repair the structure of conversations with the cheapest edits, and say what they are.

A repaired conversation may begin with a system turn and then alternates between user and assistant.
Its turns are kept, get another role, are deleted or are added; a dynamic program finds the least cost
from every turn and state to the end.  Many sets of edits can cost the least.  Their edits, written as
initials, form paths through the arcs of the program that keep the cost, and the path that reads first
in the alphabet is chosen by prefix doubling: the nodes are ranked by the next initial, then by the
next two, four and so on, while pointers double with them.

Conversations are cut into blocks of turns, so one that holds much of a table is spread over many
tasks.  The cost of passing through a block is a small matrix; these are chained to learn what lies
ahead of each block, and each block's paths to learn where they lead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_TURNS = 1 << 15
NEVER = 1 << 40

#: States: nothing yet, after system, after user, after assistant.  A conversation may end in the first and last.
ADDED = np.array([2, 2, 3, 2])
ADDED_ROLE = ("user", "user", "assistant", "user")
#: The state after keeping a turn whose role begins with s, u, a or another letter; -1 where it may not stand.
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
FOLLOWS = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool)
INITIALS = "DIKR"
ORDER = ["conv_id", "turn", "role", "head", "mark"]


def _closed(cost: np.ndarray) -> np.ndarray:
    """Costs by state (second axis) when turns may be added first."""
    once = np.minimum(cost, INSERT + cost[:, ADDED])
    return np.minimum(once, INSERT + once[:, ADDED])


END = _closed(np.array([[0, NEVER, NEVER, 0]]))[0]


def _row_arcs(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of deleting, keeping and reroling each turn in each state (turns x 4 x 3).

    ``code`` is four times the initial, plus two if the turn must go and one if it is truncated; further
    copies of a turn are always deleted.
    """
    initial, must_go, cut = code >> 2, (code & 2) > 0, (code & 1) * TRUNCATED
    kept = KEPT.T[initial]
    state = np.stack([np.broadcast_to(np.arange(4), kept.shape), np.maximum(kept, 0), np.broadcast_to(ADDED, kept.shape)], axis=2)
    cost = np.empty(state.shape, np.int64)
    cost[:, :, 0] = DELETE
    cost[:, :, 1] = np.where((kept < 0) | must_go[:, None], NEVER, KEEP + cut[:, None])
    cost[:, :, 2] = np.where(must_go, NEVER, REROLE + cut)[:, None]
    return cost + (DELETE * (n - 1))[:, None, None], state


def _to_go(cost: np.ndarray, state: np.ndarray, first: np.ndarray, last: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Least cost from before each turn, and from behind each piece, to the end (by state).

    Piece p has the turns first[p] to last[p] and needs ``ahead[p]`` (4 x any number of ends) behind it.
    All pieces are worked through together, from their last turns on.
    """
    out = np.empty((len(cost) + len(first), *ahead.shape[1:]), np.int64)
    pieces = np.arange(len(first))
    out[last + pieces] = ahead
    order = np.argsort(first - last, kind="stable")
    sizes = (last - first)[order]
    for step in range(1, int(sizes.max(initial=0)) + 1):
        own = order[:np.searchsorted(-sizes, -step, "right")]
        row = last[own] - step
        behind = out[row + own + 1]
        through = cost[row][..., None] + np.take_along_axis(behind[:, None], state[row][..., None], axis=2)
        out[row + own] = _closed(np.minimum(through.min(axis=2), NEVER))
    return out


def _pieces(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Turns of a block in order: conversation, code and copies, and where each conversation begins and ends."""
    order = np.argsort(table.column("at").to_numpy())
    conv, code, n = (table.column(c).to_numpy().astype(np.int64)[order] for c in ("conv_id", "code", "n"))
    cuts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1], [True]])) if len(conv) else np.zeros(1, np.int64)
    return conv, code, n, cuts[:-1], cuts[1:]


def _passage(table: pa.Table) -> pa.Table:
    """The cost of passing through one conversation's turns in a block, from each state to each."""
    conv, code, n, first, last = _pieces(table)
    unit = np.where(np.eye(4, dtype=bool), 0, NEVER)[None]
    matrix = _to_go(*_row_arcs(code, n), first, last, unit)[0]
    return pa.table({"conv_id": conv[:1], "block": table.column("block")[:1], "matrix": pa.array([matrix.reshape(-1)], pa.list_(pa.int64()))})


def _look_ahead(table: pa.Table) -> pa.Table:
    """Chain a conversation's passages from its end: what lies ahead of each block."""
    order = np.argsort(-table.column("block").to_numpy())
    ahead, costs = END, []
    for matrix in np.array(table.column("matrix").to_pylist())[order].reshape(-1, 4, 4):
        costs.append(ahead)
        ahead = np.minimum((matrix + ahead).min(axis=1), NEVER)
    return pa.table({"conv_id": table.column("conv_id"), "block": table.column("block").take(pa.array(order)),
                     "ahead": pa.array(costs, pa.list_(pa.int64())), "ends": np.arange(len(order)) == 0})


PATHS = "conv_id long, block long, at long, entry int, exit int, cost long, illegal long, opens int, closes int, audit string"


def _paths(table: pa.Table, known: pa.Table) -> pa.Table:
    """The first of the cheapest paths through each piece of a block, from each state it can be entered in."""
    conv, code, n, first, last = _pieces(table)
    if not len(conv):
        return pa.table({name: pa.array([], kind) for name, kind in zip(*_arrow_columns(PATHS))})
    split = {c: (ahead, ends) for c, ahead, ends in zip(*(known.column(x).to_pylist() for x in ("conv_id", "ahead", "ends")))}
    own = [split.get(c, (END, True)) for c in conv[first].tolist()]
    ends = np.array([e for _, e in own])
    cost, state = _row_arcs(code, n)
    to_go = _to_go(cost, state, first, last, np.array([a for a, _ in own])[:, :, None])[:, :, 0]

    # Arcs of every node (a place between turns and a state), in the order of INITIALS.
    places, pieces = len(to_go), np.arange(len(first))
    before = np.repeat(pieces, last - first) + np.arange(len(conv))
    price, target = np.full((places, 4, 4), NEVER), np.zeros((places, 4, 4), np.int64)
    for initial, edit in ((0, 0), (2, 1), (3, 2)):
        price[before, :, initial] = cost[:, :, edit]
        target[before, :, initial] = (before[:, None] + 1) * 4 + state[:, :, edit]
    price[:, :, 1] = INSERT
    price[(last + pieces)[~ends], :, 1] = NEVER
    target[:, :, 1] = np.arange(places)[:, None] * 4 + ADDED
    price, target, flat = price.reshape(-1, 4), target.reshape(-1, 4), to_go.reshape(-1)
    optimal = (price < NEVER) & (price + flat[target] == flat[:, None]) & (flat < NEVER)[:, None]
    stops = ~optimal.any(axis=1)

    def pointers(choice: np.ndarray) -> np.ndarray:
        return np.where(stops, np.arange(len(flat)), target[np.arange(len(flat)), choice])

    # Rank by one initial, then by twice as many in each round.
    choice = optimal.argmax(axis=1)
    rank, jump, length = np.where(stops, 0, choice + 1), pointers(choice), (~stops).astype(np.int64)
    while not stops[jump].all():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1]
        length, jump = length + length[jump], jump[jump]
    # An arc reads before another by its initial, or else by the rank of what follows.
    choice = np.where(optimal, np.arange(4) * (int(rank.max()) + 1) + rank[target], NEVER).argmin(axis=1)
    jumps = [pointers(choice)]

    states = np.array([4 if c in split else 1 for c in conv[first].tolist()])
    piece = np.repeat(pieces, states)
    entry = np.arange(len(piece)) - np.repeat(np.cumsum(states) - states, states)
    start = (first[piece] + piece) * 4 + entry
    sizes = length[start]
    node = np.repeat(start, sizes)
    step = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for k in range(int(step.max(initial=0)).bit_length()):
        if k:
            jumps.append(jumps[-1][jumps[-1]])
        node = np.where(step >> k & 1, jumps[k][node], node)
    copies = np.ones(places, np.int64)
    copies[before] = n
    written = np.where(choice[node] == 1, 1, copies[node // 4])
    text = np.repeat(np.frombuffer(INITIALS.encode(), np.uint8)[choice[node]], written)
    text[np.delete(np.arange(len(text)), np.cumsum(written) - written)] = ord("D")
    text, cuts = text.tobytes().decode(), np.concatenate([[0], np.cumsum(written)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()

    initial = code >> 2
    illegal = n - 1
    illegal[1:] += (conv[1:] == conv[:-1]) & ~FOLLOWS[initial[:-1], initial[1:]]
    at = np.sort(table.column("at").to_numpy())
    columns = [conv[first][piece], np.repeat(table.column("block")[0].as_py(), len(piece)), at[first][piece], entry, jump[start] % 4, flat[start],
               np.add.reduceat(illegal, first)[piece], initial[first][piece], initial[last - 1][piece], [text[s:e] for s, e in zip(cuts, cuts[1:])]]
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(zip(*_arrow_columns(PATHS)), columns)})


def _arrow_columns(schema: str) -> tuple[list[str], list[pa.DataType]]:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    return list(names), [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind] for kind in kinds]


def _walk(table: pa.Table) -> pa.Table:
    """Chain the blocks of a conversation from its beginning: the state in which each one is entered."""
    rows = {(r["block"], r["entry"]): r for r in table.to_pylist()}
    state, earlier, taken = 0, None, []
    for block in sorted({block for block, _ in rows}):
        row = rows[block, state]
        joint = int(earlier is not None and not FOLLOWS[earlier, row["opens"]])
        taken.append((row["conv_id"], block, state, joint))
        state, earlier = row["exit"], row["closes"]
    return pa.table(dict(zip(("conv_id", "block", "entry", "joint"), zip(*taken))), schema=pa.schema(
        [("conv_id", pa.int64()), ("block", pa.int64()), ("entry", pa.int32()), ("joint", pa.int64())]))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits to turns that come in order, each block's edits before its turns, and hash what results."""
    current, done, digest, edits, state, empty = None, [], None, iter(()), 0, True

    def say(role: str, text: str) -> None:
        nonlocal empty
        digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
        empty = False

    def added(edit: str | None) -> str | None:
        """Write added turns until another edit comes."""
        nonlocal state
        while edit == "I":
            say(ADDED_ROLE[state], "")
            state, edit = int(ADDED[state]), next(edits, None)
        return edit

    def batch() -> pa.RecordBatch:
        ids, hashes = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])

    for part in batches:
        for conv, audit, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if conv != current:
                if current is not None:
                    added(next(edits, None))
                    done.append((current, digest.hexdigest()))
                current, digest, edits, state, empty = conv, hashlib.sha256(), iter(()), 0, True
            if audit is not None:
                added(next(edits, None))
                edits = iter(audit)
                continue
            edit = added(next(edits))
            if edit == "K":
                say(role, text)
                state = int(KEPT[state, "sua".index(role[0])])
            elif edit == "R":
                say(ADDED_ROLE[state], text)
                state = int(ADDED[state])
        yield batch()
        done = []
    if current is not None:
        added(next(edits, None))
        done.append((current, digest.hexdigest()))
    yield batch()


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null role or text counts as one space,
    and rows without conv_id take no part.  Turns are taken by number, nulls first; those of one number
    by role and text.  A turn's first fault counts: ``blank``, ``duplicate`` (role and text as in an
    earlier turn) or ``truncated`` (no sentence end).  Blank and duplicate turns must be deleted, and
    keeping a truncated one costs 5.  Also returned: ``gaps`` in the numbers, ``illegal`` neighbours,
    ``cost``, ``audit`` (initials of Keep, Rerole, Delete and Insert) and ``repaired_sha256`` of the
    repaired ``role:text`` lines.  Conversations that only the ids in ``conversations`` name have no turns.

    The turns of a conversation pass through one task for the digest, which has to read them in a row,
    but are never held together; all other steps spread them over blocks.
    """
    work = Workspace(turns.sparkSession, "conversation-repair")
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = said.select("*", F.left("text", F.lit(32)).alias("head"), F.md5("text").alias("mark"))
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(ending == "", 2).when(ending.isin(".", "!", "?"), 0).otherwise(1)
    counted = said.groupBy(*ORDER).agg(F.count("*").alias("n"), F.max(fault).alias("fault"))
    ordered = work.save(counted.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("at", F.monotonically_increasing_id()), "ordered")

    original = ordered.groupBy("conv_id", "role", "mark").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("original"))
    place = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    initial = F.when((F.col("role") != "") & (place > 0), place - 1).otherwise(3)
    seen = F.col("original").isNull() & (F.col("fault") < 2)
    code = initial * 4 + F.when(seen | (F.col("fault") == 2), 2).otherwise(F.col("fault"))
    # Numbers run on within a partition of the sort, and the partition stands in the upper bits.
    rows = work.save(ordered.join(original, "at", "left").select("at", F.floor(F.col("at") / BLOCK_TURNS).cast("long").alias("block"), "conv_id", "turn", "n", "fault",
                                                                 seen.alias("seen"), code.cast("int").alias("code")), "rows")
    copies = F.col("n") - 1
    counts = work.save(rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        F.sum(F.when(F.col("fault") == 2, F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == 2, 0).when(F.col("seen"), F.col("n")).otherwise(copies)).alias("duplicate"),
        F.sum(F.when(~F.col("seen") & (F.col("fault") == 1), 1).otherwise(0)).alias("truncated"),
        (F.min("block") < F.max("block")).alias("split")), "counts")

    light = rows.select("at", "block", "conv_id", "n", "code")
    split = light.join(counts.where("split").select("conv_id"), "conv_id", "left_semi")
    passages = split.groupBy("conv_id", "block").applyInArrow(_passage, "conv_id long, block long, matrix array<long>")
    ahead = work.save(passages.groupBy("conv_id").applyInArrow(_look_ahead, "conv_id long, block long, ahead array<long>, ends boolean"), "ahead")
    paths = work.save(light.groupBy("block").cogroup(ahead.groupBy("block")).applyInArrow(_paths, PATHS), "paths")
    # Only conversations that lie in several blocks have paths from other states than the first.
    several = paths.join(ahead.select("conv_id").distinct(), "conv_id", "left_semi").drop("audit")
    walked = several.groupBy("conv_id").applyInArrow(_walk, "conv_id long, block long, entry int, joint long")
    whole = paths.join(ahead.select("conv_id").distinct(), "conv_id", "left_anti").withColumn("joint", F.lit(0).cast("long"))
    taken = work.save(paths.join(walked, ["conv_id", "block", "entry"]).unionByName(whole), "taken")

    edits = taken.select("at", "audit").join(ordered.select("at", *ORDER), "at").select(*ORDER, "audit", F.lit(None).cast("string").alias("text"))
    both = edits.unionByName(said.select(*ORDER, F.lit(None).cast("string").alias("audit"), "text"))
    digests = both.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("audit").isNull()).select("conv_id", "audit", "role", "text").mapInArrow(
        _digest_batches, "conv_id long, repaired_sha256 string")

    audits = taken.groupBy("conv_id").agg(F.sum(F.col("illegal") + F.col("joint")).alias("illegal"), F.min_by("cost", "block").alias("cost"),
                                          F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    result = counts.drop("split").join(audits, "conv_id").join(digests, "conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        result = ids.join(result, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return result.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
