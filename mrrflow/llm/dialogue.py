"""Repairing the structure of conversations with the fewest, least edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation, ending with the
assistant's; or no turn at all.  Roles count by their initial.  Turns may be kept (free), given the role user or
assistant (2), deleted (3) or inserted without text (2); keeping a turn that breaks off costs 1.  Blank turns and
repeated ones must go.  Of the cheapest repairs, the one whose edit initials (the *audit*) come first in ASCII order
is taken.

The choice is a path through nodes (place between turns, role so far):

* conversations are cut into pieces of at most ``PIECE`` turns, so a very long one spreads over many tasks;
* dynamic programming gives each node's least cost to the end; pieces are joined by their costs from each role on
  entry to each on exit, four by four numbers a piece;
* the edits on cheapest paths are ranked by the first letter of the audit that starts with them, then by the first
  2, 4, 8 ... letters, as two neighbouring ranks give the next; the pointers to the edit 1, 2, 4 ... steps on, doubled
  along with the ranks, then list the whole least path.

Only the last step reads a conversation as a whole: its digest can't be split.  It holds one turn at a time, and the
audit, which is part of the result.

Defined results: NULL roles and texts are one space; turns come by number, NULL first, and by role and text within a
number; a NULL id is a conversation like any other; conversations without turns have zeros and an empty audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

PIECE = 4096
SPACE = r"\x20\x09-\x0D"

# Role so far: 0 nothing, 1 system, 2 user, 3 assistant.
ADDED = np.array([2, 2, 3, 2])  # after an inserted turn, or one given the role that is due
NO = -1
KEPT = np.array([[1, NO, NO, NO], [2, 2, NO, 2], [NO, NO, 3, NO], [NO, NO, NO, NO]])  # by initial (s, u, a, other)
EDITS = "DIKR"
DELETE, INSERT, REROLE, BROKEN = 3, 2, 2, 1
FAR = 1 << 40
AT_END = [0, 2 * INSERT, INSERT, 0]

TURN = ["conv_id", "turn", "role", "head", "said"]
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """Faults and least repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` and ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by first
    fault), ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` and ``repaired_sha256``,
    the digest of the repaired ``role:text`` lines.  ``ids`` names conversations to report even if they have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    spoken = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 16).alias("head"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("said"),
        text.alias("text"),
    )
    edits = choose_edits(_distinct_turns(spoken), piece)
    nothing = {"text": "string", "n": "long", "fault": "string", "edit": "string"}
    rows = edits.select(*TURN, F.lit(0).alias("kind"), F.lit(None).cast("string").alias("text"), "n", "fault", "edit")
    rows = rows.unionByName(spoken.withColumn("kind", F.lit(1)).withColumns({c: F.lit(None).cast(t) for c, t in nothing.items() if c != "text"}))
    if ids is not None:
        named = ids.select("conv_id").distinct().withColumn("kind", F.lit(2))
        rows = rows.unionByName(named, allowMissingColumns=True)
    in_order = rows.repartition("conv_id").sortWithinPartitions(*TURN, "kind")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(_report, f"conv_id {kind}, {REPORT}")


def _distinct_turns(spoken: DataFrame) -> DataFrame:
    """Each different turn once, with its number of copies ``n`` and the first ``fault`` of the first copy."""
    blank, open_ended = ~F.col("text").rlike(f"[^{SPACE}]"), ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    measured = spoken.select(*TURN, F.when(blank, "blank").when(open_ended, "truncated").alias("fault"))
    distinct = publish_table(
        measured.groupBy(*TURN).agg(F.count(F.lit(1)).alias("n"), F.max("fault").alias("fault")),
        new_workspace(spoken.sparkSession, "conversation-turns"),
    )
    again = (
        distinct.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"))
        .agg(F.min(F.struct("turn")).alias("_first"), F.count(F.lit(1)).alias("_times"))
        .where("_times > 1")
    )
    joined = distinct.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    later = F.coalesce(F.struct("turn") > F.col("_first"), F.lit(False))
    fault = F.when(later & ~F.coalesce(F.col("fault") == "blank", F.lit(False)), "duplicate").otherwise(F.col("fault"))
    return joined.select(*TURN, "n", fault.alias("fault"))


def choose_edits(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """``turns`` with the ``edit`` of each one's first copy: an initial, with those of turns inserted beside it."""
    spark = turns.sparkSession
    in_order = turns.repartitionByRange(*TURN).sortWithinPartitions(*TURN)
    # These numbers grow along the order, also from one partition to the next.
    placed = publish_table(in_order.withColumn("at", F.monotonically_increasing_id()), new_workspace(spark, "conversation-order"))
    number = F.col("at") - F.col("at") % piece
    placed = placed.withColumn("piece", number)
    # Conversations in more than one piece: the very long ones, and those that a border happens to cut.
    cut = placed.groupBy("conv_id").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last")
    facts = placed.select("conv_id", "piece", "at", F.substring("role", 1, 1).alias("initial"), "fault")
    cut_facts = facts.join(cut.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    kind = turns.schema["conv_id"].dataType.simpleString()
    through = _by_piece(cut_facts).mapInArrow(_costs_through, f"conv_id {kind}, piece long, costs array<long>")
    exits = publish_table(
        through.groupBy("conv_id").applyInPandas(_costs_at_exit, f"conv_id {kind}, piece long, exits array<long>, opens boolean"),
        new_workspace(spark, "conversation-pieces"),
    )
    same_piece = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))
    known = facts.join(exits.withColumnsRenamed({"conv_id": "_conv", "piece": "_piece"}), same_piece, "left")
    traced = publish_table(
        _by_piece(known.select(*facts.columns, "exits", "opens")).mapInArrow(
            _least_edits, f"conv_id {kind}, piece long, at long, edits array<string>, leaves array<int>"
        ),
        new_workspace(spark, "conversation-edits"),
    )
    entries = (
        traced.where("leaves is not null")
        .groupBy("conv_id")
        .applyInPandas(_follow, f"conv_id {kind}, piece long, enters int")
        .withColumnsRenamed({"conv_id": "_conv", "piece": "_piece"})
    )
    chosen = traced.join(entries, same_piece, "left").select("at", F.get("edits", F.coalesce("enters", F.lit(0))).alias("edit"))
    return placed.join(chosen, "at").select(*TURN, "n", "fault", "edit")


def _by_piece(facts: DataFrame) -> DataFrame:
    return facts.repartition("piece").sortWithinPartitions("at")


class Stretch:
    """Turns of whole pieces in order, and where each conversation's stretch in its piece begins and ends."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        ids, pieces = rows["conv_id"].to_pylist(), rows["piece"].to_numpy()
        new = [a != b for a, b in zip(ids, [object(), *ids])]
        self.first = np.flatnonzero(np.array(new) | (np.diff(pieces, prepend=-1) != 0))
        self.last = np.append(self.first[1:], len(ids)) - 1
        faults = rows["fault"].to_pylist()
        self.initial = np.array(["sua".find(r) if r else 3 for r in rows["initial"].to_pylist()]) % 4
        self.goes = np.array([f in ("blank", "duplicate") for f in faults])
        self.broken = np.array([BROKEN * (f == "truncated") for f in faults])

    def options(self, rows: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Cost to the end of deleting, keeping and re-roling each row, by the role so far (rows x 3 x 4)."""
        kept = KEPT[self.initial[rows]]
        keep = np.where(kept == NO, FAR, np.take_along_axis(after, np.maximum(kept, 0), 1)) + self.broken[rows, None]
        rerole = REROLE + after[:, ADDED] + self.broken[rows, None]
        stays = np.where(self.goes[rows, None, None], FAR, np.stack([keep, rerole], 1))
        return np.concatenate([DELETE + after[:, None], stays], 1)

    def costs(self, exits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least cost to the end before and after every row, given the costs after each stretch."""
        before, after = np.empty((2, len(self.initial), 4), np.int64)
        length = self.last - self.first + 1
        for back in range(length.max(initial=0)):
            live = length > back
            rows = self.last[live] - back
            after[rows] = exits[live] if back == 0 else before[rows + 1]
            least = self.options(rows, after[rows]).min(1)
            least[:, [2, 3]] = np.minimum(least[:, [2, 3]], INSERT + least[:, [3, 2]])
            least[:, :2] = np.minimum(least[:, :2], INSERT + least[:, [2, 2]])
            before[rows] = least
        return before, after


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    """The rows of a sorted partition, regrouped so that no piece is split."""
    held: list[pa.Table] = []
    for batch in batches:
        pieces = batch.column("piece").to_numpy()
        table = pa.Table.from_batches([batch])
        if held and held[-1]["piece"][-1].as_py() != pieces[0]:
            yield Stretch(pa.concat_tables(held))
            held = []
        border = int(np.searchsorted(pieces, pieces[-1]))
        if border:
            yield Stretch(pa.concat_tables([*held, table.slice(0, border)]))
            held = []
        held.append(table.slice(border))
    if held:
        yield Stretch(pa.concat_tables(held))


def _costs_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch, the least cost from each role on entry to each role on exit."""
    for part in _whole_pieces(batches):
        to = [part.costs(np.tile(np.where(np.arange(4) == role, 0, FAR), (len(part.first), 1)))[0][part.first] for role in range(4)]
        costs = np.minimum(np.stack(to, 2), FAR).reshape(len(part.first), 16)
        names = [part.rows[c].take(pa.array(part.first)).combine_chunks() for c in ("conv_id", "piece")]
        yield pa.RecordBatch.from_arrays([*names, pa.array(costs.tolist(), pa.list_(pa.int64()))], ["conv_id", "piece", "costs"])


def _costs_at_exit(pieces: pd.DataFrame) -> pd.DataFrame:
    """A conversation's least cost to the end after each of its pieces; NULL after the last."""
    pieces = pieces.sort_values("piece")
    after, exits = np.array(AT_END), []
    for costs in pieces["costs"][::-1]:
        exits.append(after.tolist())
        after = (np.asarray(costs).reshape(4, 4) + after).min(1)
    exits = [None, *exits[1:]][::-1]
    opens = [True] + [False] * (len(exits) - 1)
    return pd.DataFrame({"conv_id": pieces["conv_id"].array, "piece": pieces["piece"].array, "exits": exits, "opens": opens})


def _least_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per turn its edit, by the role on entry to the piece; on a stretch's last turn also the roles it leaves."""
    for part in _whole_pieces(batches):
        n = len(part.initial)
        exits = part.rows["exits"].take(pa.array(part.last)).to_pylist()
        opens = np.array([o is not False for o in part.rows["opens"].take(pa.array(part.first)).to_pylist()])
        ends = np.array([e is None for e in exits])
        edits, leaves = _trace(part, np.array([e or AT_END for e in exits]), ends, opens)
        left = [None] * n
        for row, roles, whole in zip(part.last.tolist(), leaves, (ends & opens).tolist()):
            left[row] = None if whole else roles
        columns = [part.rows[c].combine_chunks() for c in ("conv_id", "piece", "at")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(edits, pa.list_(pa.string())), pa.array(left, pa.list_(pa.int32()))],
            ["conv_id", "piece", "at", "edits", "leaves"],
        )


def _trace(part: Stretch, exits: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> tuple[list, list]:
    n, stretches = len(part.initial), len(part.first)
    before, after = part.costs(exits)
    # Nodes: four before each row, then four after each stretch.
    following = np.arange(1, n + 1)
    following[part.last] = n + np.arange(stretches)
    delete, keep, rerole = np.moveaxis(part.options(np.arange(n), after), 1, 0)
    insert = INSERT + before[:, ADDED]
    here, role = np.indices((n, 4))
    onward = following[:, None] * 4
    targets = [onward + role, here * 4 + ADDED, onward + np.maximum(KEPT[part.initial], 0), onward + ADDED]
    least = [np.flatnonzero(cost == before) for cost in (delete, insert, keep, rerole)]
    # A conversation that would end on a system or user turn is completed.
    closing = 4 * (n + np.flatnonzero(ends))[:, None] + [1, 2]
    source = np.concatenate([*least, closing.ravel()])
    letter = np.repeat([0, 1, 2, 3, 1], [*map(len, least), closing.size])
    target = np.concatenate([*(t.ravel()[found] for t, found in zip(targets, least)), (closing + 1).ravel()])

    # One node per edit on a cheapest path, and a last one that stands for the end.
    end = len(source)
    rank = np.append(letter + 1, 0)

    def first_edit() -> np.ndarray:
        """The least edit that leaves each node, by the ranks so far."""
        order = np.lexsort((rank[:-1], source))
        nodes, at = np.unique(source[order], return_index=True)
        found = np.full(4 * (n + stretches), end)
        found[nodes] = order[at]
        return found

    steps = [np.append(first_edit()[target], end)]
    while (steps[-1] != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[steps[-1]], return_inverse=True)[1]
        steps.append(steps[-1][steps[-1]])
    first = first_edit()

    edits: list[list[str]] = [[] for _ in range(n)]
    leaves: list[list[int]] = [[] for _ in range(stretches)]
    row_of = np.append(np.repeat(np.arange(n), 4), np.repeat(part.last, 4))
    for entry in range(4):
        asked = np.flatnonzero(~opens) if entry else np.arange(stretches)
        path = first[part.first[asked] * 4 + entry]
        owner, depth = asked, np.zeros(len(asked), np.int64)
        for doubling, step in enumerate(steps):
            path, owner, depth = np.append(path, step[path]), np.tile(owner, 2), np.append(depth, depth + (1 << doubling))
            path, owner, depth = path[path != end], owner[path != end], depth[path != end]
        order = np.lexsort((depth, owner))
        path, owner = path[order], owner[order]
        for stretch in asked.tolist():
            for row in range(part.first[stretch], part.last[stretch] + 1):
                edits[row].append("")
        for row, code in zip(row_of[source[path]].tolist(), letter[path].tolist()):
            edits[row][-1] += EDITS[code]
        final = np.flatnonzero(np.diff(owner, append=-1))
        for stretch, role_after in zip(owner[final].tolist(), (target[path[final]] % 4).tolist()):
            leaves[stretch].append(role_after)
    return edits, leaves


def _follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """The role on entry to each piece of a conversation, from the roles the pieces before it leave."""
    pieces = pieces.sort_values("piece")
    role, enters = 0, []
    for leaves in pieces["leaves"]:
        enters.append(role)
        role = int(leaves[role])
    return pd.DataFrame({"conv_id": pieces["conv_id"].array, "piece": pieces["piece"].array, "enters": enters})


class _Conversation:
    """Counts, audit and digest of a conversation whose turns are added in order."""

    ROLES = {2: "user", 3: "assistant"}

    def __init__(self):
        self.numbers: list[int] = []  # least, greatest, how many
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.previous: str | None = None
        self.audit: list[str] = []
        self.role = 0
        self.digest, self.lines = hashlib.sha256(), 0
        self.waiting: tuple[str, str] | None = None

    def edit(self, turn: int | None, role: str, copies: int, fault: str | None, edit: str) -> None:
        if turn is not None:
            if not self.numbers:
                self.numbers = [turn, turn, 1]
            elif turn != self.numbers[1]:
                self.numbers = [self.numbers[0], turn, self.numbers[2] + 1]
        if fault:
            self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        if self.previous is not None:
            self.illegal += self.previous + role[:1] not in ("su", "ua", "au")
        self.illegal += copies - 1
        self.previous = role[:1]
        own = next(i for i, c in enumerate(edit) if c != "I")
        self.audit.append(edit[: own + 1] + "D" * (copies - 1) + edit[own + 1 :])
        self.cost += DELETE * (copies - 1)
        self._insert(edit[:own])
        if edit[own] == "D":
            self.cost += DELETE
            self._insert(edit[own + 1 :])
            return
        self.cost += BROKEN * (fault == "truncated")
        if edit[own] == "R":
            self.cost += REROLE
            self.role = int(ADDED[self.role])
            role = self.ROLES[self.role]
        else:
            self.role = int(KEPT["sua".index(role[0])][self.role])
        self.waiting = role, edit[own + 1 :]

    def text(self, text: str) -> None:
        """The text of the turn edited last; further copies of it were deleted."""
        if self.waiting:
            role, inserted = self.waiting
            self.waiting = None
            self._line(f"{role}:{text}")
            self._insert(inserted)

    def _insert(self, edits: str) -> None:
        for _ in edits:
            self.cost += INSERT
            self.role = int(ADDED[self.role])
            self._line(f"{self.ROLES[self.role]}:")

    def _line(self, line: str) -> None:
        self.digest.update(("\n" * (self.lines > 0) + line).encode("utf-8"))
        self.lines += 1

    def result(self) -> tuple:
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.numbers[2] if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits and texts, each edit before the texts it applies to."""
    columns = ["conv_id", "turn", "role", "kind", "text", "n", "fault", "edit"]
    names = ["conv_id", *[field.split()[0] for field in REPORT.split(", ")]]
    current, conversation, kind_of_id = None, None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        values = list(zip(*done))
        kinds = [kind_of_id, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names)

    for batch in batches:
        kind_of_id = batch.column("conv_id").type
        done = []
        for conv, turn, role, kind, text, n, fault, edit in zip(*[batch.column(c).to_pylist() for c in columns]):
            if conversation is None or conv != current:
                if conversation is not None:
                    done.append((current, *conversation.result()))
                current, conversation = conv, _Conversation()
            if kind == 0:
                conversation.edit(turn, role, n, fault, edit)
            elif kind == 1:
                conversation.text(text)
        if done:
            yield rows(done)
    if conversation is not None:
        yield rows([(current, *conversation.result())])
