"""Repair of dialogues: the cheapest edits after which user and assistant take turns again.

A dialogue should be an optional system message followed by pairs of a user and an assistant
message. Messages can be kept, given the other role or deleted, and empty ones can be inserted.
The cheapest edits follow from the costs of finishing the dialogue from each possible state, worked
out from its end (Viterbi). To do so in parallel, dialogues are cut into chunks, and each chunk
starts from costs that are only guessed. Then every chunk takes over what its successor has
found and runs again, until nothing changes but by a constant, which doesn't matter for
choosing edits; this takes few passes, because different costs soon lead to the same
choices. Edits are then traced from the front in the same way.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from parcelmart.session import checkpoint_dir

#: Two to this power is the number of messages in a chunk.
CHUNK_BITS = 10
#: States: nothing written yet, or the last message written is by the system, a user, an assistant.
#: The state that follows when the user or assistant message that is due gets written:
NEXT = (2, 2, 3, 2)
WRITER = {2: "user", 3: "assistant"}
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What it costs more to leave a truncated message in.
TRUNCATED_COST = 1
#: Faults of a message, in this order: no text, said before in the dialogue, no full stop at its end.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, ...]
EDIT = (StructType().add("edit", StringType()).add("role", StringType()).add("times", LongType())
        .add("fault", StringType()).add("misplaced", LongType()))


def _edits(state: int, initial: str, fault: str) -> dict[str, tuple[int, int]]:
    """The edits that settle a message, with their costs and the states after them."""
    more = TRUNCATED_COST * (fault == TRUNCATED)
    found = {"D": (COST["D"], state)}
    if fault not in (BLANK, DUPLICATE):
        if initial == "s" and state == 0:
            found["K"] = (more, 1)
        elif initial == ("a" if state == 2 else "u"):
            found["K"] = (more, NEXT[state])
        found["R"] = (COST["R"] + more, NEXT[state])
    return found


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs of going on from each state when messages may be inserted first."""
    for _ in range(2):
        costs = [min(c, COST["I"] + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return costs


#: A dialogue may end before anything is written or after an assistant's message.
END: Costs = tuple(_with_inserts([0, 99, 99, 0]))


@lru_cache(maxsize=None)  # few different costs can occur
def _before(after: Costs, initial: str, fault: str) -> Costs:
    """The costs before a message, given those after it; the least of them counts as 0."""
    costs = _with_inserts([min(c + after[to] for c, to in _edits(s, initial, fault).values()) for s in range(4)])
    return tuple(c - min(costs) for c in costs)


def chunk_costs(initials: str, faults: str, after: Costs) -> list[Costs]:
    """The costs before each message of a chunk, and last those after the chunk."""
    costs = [after]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs.append(_before(costs[-1], initial, fault))
    return costs[::-1]


@lru_cache(maxsize=None)
def _settle(state: int, after: Costs, initial: str, fault: str) -> tuple[str, int]:
    """The cheapest edits from before a message to after it, the least in the alphabet among equals,
    and the state they lead to."""
    closed = _with_inserts([min(c + after[to] for c, to in _edits(s, initial, fault).values()) for s in range(4)])
    edits = ""
    while True:
        ways = {e: (c + after[to], to) for e, (c, to) in _edits(state, initial, fault).items()}
        ways["I"] = (COST["I"] + closed[NEXT[state]], NEXT[state])
        edit = min(e for e, (cost, _) in ways.items() if cost == closed[state])
        edits, state = edits + edit, ways[edit][1]
        if edit != "I":
            return edits, state


def chunk_edits(initials: str, faults: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The edits of each message of a chunk that begins in ``state``, and the state it ends in."""
    costs, found = chunk_costs(initials, faults, after), []
    for initial, fault, then in zip(initials, faults, costs[1:]):
        edits, state = _settle(state, then, initial, fault)
        found.append(edits)
    return found, state


@F.pandas_udf(ArrayType(IntegerType()))
def _costs_before(initials: pd.Series, faults: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([list(chunk_costs(i, f, tuple(map(int, a)))[0]) for i, f, a in zip(initials, faults, after)], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _state_after(initials: pd.Series, faults: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([[chunk_edits(i, f, tuple(map(int, a)), int(s[0]))[1]] for i, f, a, s in zip(initials, faults, after, state)], dtype=object)


def _written(initials: str, faults: str, copies: list[int], after: Costs, state: int, previous: str | None, last: bool) -> list[list[tuple]]:
    """For each message of a chunk, what is written or left out in its place."""
    found = []
    for (initial, fault, n), edits in zip(zip(initials, faults, copies), chunk_edits(initials, faults, after, state)[0]):
        steps = []
        for edit in edits:
            state = state if edit == "D" else 1 if (edit, initial, state) == ("K", "s", 0) else NEXT[state]
            role = WRITER[state] if edit in "IR" else None
            own = edit != "I"
            misplaced = int(own and previous is not None and previous + initial not in LEGAL)
            steps.append((edit, role, 1, fault if own else None, misplaced))
        if n > 1:  # the same message again
            steps.append(("D", None, int(n) - 1, BLANK if fault == BLANK else DUPLICATE, int(n) - 1))
        found.append(steps)
        previous = initial
    while last and state in (1, 2):
        state = NEXT[state]
        found[-1].append(("I", WRITER[state], 1, None, 0))
    return found


@F.pandas_udf(ArrayType(ArrayType(EDIT)))
def _steps(initials: pd.Series, faults: pd.Series, copies: pd.Series, after: pd.Series, state: pd.Series,
           previous: pd.Series, last: pd.Series) -> pd.Series:
    rows = zip(initials, faults, copies, after, state, previous, last)
    return pd.Series([[[dict(zip(EDIT.names, step)) for step in steps] for steps in
                       _written(i, f, n, tuple(map(int, a)), int(s[0]), p, bool(z))] for i, f, n, a, s, p, z in rows], dtype=object)


def _converged(chunks: DataFrame, neighbour: str, first: Column, guess: Column, given: str, run: Column) -> DataFrame:
    """The chunks with what each has been given by its neighbour, as ``given``.

    All start from a guess, but for those without a neighbour. Whichever was given something else than
    its neighbour then found runs again, until there is none. ``run`` works on column ``given``."""
    now = chunks.withColumn(given, F.when(F.col(neighbour).isNull(), first).otherwise(guess)).withColumn("_found", run).checkpoint()
    while True:
        handed = now.select(F.col("chunk").alias(neighbour), F.col("_found").alias("_handed"))
        met = now.join(handed, neighbour, "left").checkpoint()
        stale = met.where(F.col("_handed") != F.col(given))
        if stale.isEmpty():
            return now.drop("_found")
        fresh = met.where(F.col("_handed").isNull() | (F.col("_handed") == F.col(given)))
        again = stale.withColumn(given, F.col("_handed")).withColumn("_found", run)
        now = fresh.unionByName(again).drop("_handed").select(*now.columns).checkpoint()


def repair(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The cheapest edits of every dialogue, in order of ``conv_id``, ``place``, ``step``.

    Each row is a message that is kept (``edit`` K), given the other role (R), deleted (D) or
    inserted without text (I), with its ``role`` and ``text`` as they are afterwards. What is not
    deleted makes up the repaired dialogue: an optional system message, then user and assistant
    in turn. Deleting costs 3, inserting and changing a role 2, leaving in a truncated message 1; of
    several cheapest ways, the one whose edits come first in the alphabet is taken.

    ``fault`` is ``b`` for a message without text, ``d`` for one that was said before by the same role
    (both are always deleted), ``t`` for one that does not end in a full stop, question or
    exclamation mark. ``misplaced`` counts messages whose role may not follow the one before. ``times``
    is above 1 for deleted repetitions of one message and turn.

    Messages are taken by turn, those without a turn number first, and within a turn by role, text
    and checksum. Roles count by their initial; a null role is empty, fits nowhere and can only be
    changed or deleted. A null text is empty. Messages without a conversation form one of their own."""
    checkpoint_dir(turns.sparkSession)
    said = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "head", "said")]
    placed = (said.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("head", F.substring("text", 1, 64)).withColumn("said", F.sha2(F.concat_ws(":", "role", "text"), 256))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()).drop("head").checkpoint())

    first = placed.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("as")).agg(F.min("place").alias("first")).checkpoint()
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    marks = (placed.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("as")))
             .select("conv_id", "place", F.when(F.col("role") == "", "?").otherwise(F.substring("role", 1, 1)).alias("initial"),
                     fault.alias("fault"), "copies"))
    in_dialogue = Window.partitionBy("conv_id").orderBy("chunk")  # a row for each chunk
    chunks = (marks.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault", "copies"))).alias("m"))
              .select("conv_id", F.col("m")[0]["place"].alias("chunk"), F.col("m.place").alias("places"),
                      F.array_join("m.initial", "").alias("initials"), F.array_join("m.fault", "").alias("faults"), F.col("m.copies").alias("copies"))
              .withColumn("following", F.lead("chunk").over(in_dialogue)).withColumn("preceding", F.lag("chunk").over(in_dialogue))
              .withColumn("previous", F.lag(F.substring("initials", -1, 1)).over(in_dialogue)))

    whole = lambda *numbers: F.array(*map(F.lit, numbers)).cast("array<int>")
    chunks = _converged(chunks, "following", whole(*END), whole(*END), "after", _costs_before("initials", "faults", "after"))
    chunks = _converged(chunks, "preceding", whole(0), whole(3), "state", _state_after("initials", "faults", "after", "state"))
    steps = (chunks.withColumn("steps", _steps("initials", "faults", "copies", "after", "state", "previous", F.col("following").isNull()))
             .select(F.explode(F.arrays_zip("places", "steps")).alias("m")).select(F.col("m.places").alias("place"), F.col("m.steps").alias("steps")))
    return (placed.join(steps, "place").select("conv_id", "turn", "place", "role", "text", F.posexplode("steps").alias("step", "e"))
            .select("conv_id", "turn", "place", "step", "e.edit", F.coalesce("e.role", "role").alias("role"),
                    F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"), "e.fault", "e.times", "e.misplaced"))


def missing_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """``conv_id`` and ``gaps``: the turn numbers missing between a dialogue's first and last."""
    numbers = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn")).distinct()
    return numbers.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
