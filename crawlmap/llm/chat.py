"""Chat transcripts repaired to a legal order of roles at the least cost, and rendered.

A legal conversation is an optional system turn, then user and assistant in turn, ending with
the assistant.  For every turn dynamic programming chooses whether it keeps its role, takes
another one, continues the turn before it, or follows an inserted empty turn, so that the whole
conversation costs least.

Long conversations are cut into blocks.  A block is summed up by the least cost between each
pair of roles before and after it; those small tables, not the turns, are brought together to
fix the role at every cut, and each block is then repaired on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged
from crawlmap.operators.sequence import prefix_scan
from crawlmap.session import ship_library

ROLES = ["start", "system", "user", "assistant"]
SYNONYMS = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1, 2, 3
BLOCK_TURNS = 512
OPEN, CLOSE = "<|im_start|>{role}\n", "<|im_end|>\n"
#: What would open or close a turn inside a text, and how it is written instead.
MARKER, HARMLESS = re.compile(r"<\|(im_start|im_end)\|>"), r"<| \1 |>"
_FAR = 10**9


def _moves(role: int) -> list[list[tuple[int, int, str, int]]]:
    """From each role before a turn: (cost, role it gets, action, role inserted before it or 0)."""
    moves = []
    for before in range(4):
        options = []
        for new in (1, 2, 3):
            changed = 0 if new == role else RELABEL if role else 1
            name = "relabel" if changed else "keep"
            if new == before:
                options.append((MERGE + changed, new, "merge", 0))
            if new in NEXT[before]:
                options.append((changed, new, name, 0))
            options += [(INSERT + changed, new, name, middle) for middle in NEXT[before] if new in NEXT[middle]]
        moves.append(sorted(options))
    return moves


MOVES = [_moves(role) for role in range(4)]


def role_number(role: str | None) -> int:
    """1 to 3 for a known role in any case, 0 for a missing or unknown one."""
    name = (role or "").strip().lower()
    name = SYNONYMS.get(name, name)
    return ROLES.index(name) if name in ROLES[1:] else 0


def _costs_to(roles: list[int], final: list[int]) -> list[list[int]]:
    """For every turn and role before it, the least cost from there on when ending in a role costs ``final``."""
    table = [final]
    for role in reversed(roles):
        table.append([min(cost + table[-1][new] for cost, new, _, _ in MOVES[role][before]) for before in range(4)])
    return table[::-1]


def repair(roles: list[int], first: int = 0, last: int | None = None) -> list[tuple[int, str, int]]:
    """(role, action, role inserted before or 0) per turn, from role ``first``; to ``last``, or to any legal end."""
    final = [INSERT, _FAR, INSERT, 0] if last is None else [0 if role == last else _FAR for role in range(4)]
    table, before, chosen = _costs_to(roles, final), first, []
    for turn, role in enumerate(roles):
        _, before, action, inserted = min(MOVES[role][before], key=lambda move: move[0] + table[turn + 1][move[1]])
        chosen.append((before, action, inserted))
    return chosen


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=lambda row: (row["_key"], row["_block"])):
        yield list(block)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        roles = [role_number(row["role"]) for row in block]
        ends = [_costs_to(roles, [0 if role == end else _FAR for role in range(4)])[0] for end in range(4)]
        yield pa.RecordBatch.from_pylist([{"_key": block[0]["_key"], "_block": block[0]["_block"],
                                           "costs": [ends[end][start] for start in range(4) for end in range(4)]}])


def cut_roles(tables: list[list[int]]) -> list[int]:
    """The role after each block of a conversation, given the blocks' cost tables in order."""
    ahead = [[INSERT, _FAR, INSERT, 0]]
    for costs in reversed(tables):
        ahead.append([min(costs[4 * start + end] + ahead[-1][end] for end in range(4)) for start in range(4)])
    ahead, role, roles = ahead[::-1], 0, []
    for costs, later in zip(tables, ahead[1:]):
        role = min(range(4), key=lambda end: costs[4 * role + end] + later[end])
        roles.append(role)
    return roles


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        first, last, out = block[0]["_first"], block[0]["_last"], []
        for row, (role, action, inserted) in zip(block, repair([role_number(r["role"]) for r in block], first, last)):
            text = MARKER.sub(HARMLESS, row["text"] or "")
            if action == "merge":
                piece = "\n\n" + text
            else:
                begun = CLOSE if row["position"] > 1 else ""
                empty = OPEN.format(role=ROLES[inserted]) + CLOSE if inserted else ""
                piece = begun + empty + OPEN.format(role=ROLES[role]) + text
            if row["position"] == row["_turns"]:
                piece += CLOSE + (OPEN.format(role="assistant") + CLOSE if role == 2 else "")
            out.append({"conv_id": row["conv_id"], "position": row["position"], "role": row["role"], "new_role": ROLES[role],
                        "action": action, "inserted": ROLES[inserted] if inserted else None, "rendered": piece})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), ("position", pa.int64()), *((c, pa.string()) for c in ("role", "new_role", "action", "inserted", "rendered"))]))


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations of turns(conv_id, turn, role, text).

    Returns one row per turn: conv_id, position (from 1), role, new_role, action (keep, relabel or
    merge), inserted (the role of an empty turn put before it) and rendered.  A conversation's
    text is its ``rendered`` values in order of position.  Turns come in order of turn, nulls
    first, then role and text.  Unknown and missing roles may become any role at little cost; null
    texts are empty; turns without conv_id form one conversation; repeated rows are turns of
    their own.  Turn markers inside a text are written with spaces, so no text can open or close
    a turn.
    """
    ship_library()
    lowest = -(2**63)
    keyed = turns.select(F.col("conv_id").cast("bigint"), F.coalesce(F.col("conv_id").cast("bigint"), F.lit(lowest)).alias("_key"),
                         F.coalesce(F.col("turn").cast("bigint"), F.lit(lowest)).alias("_turn"), "role", "text")
    placed = staged(prefix_scan(keyed, ["_key"], ["_turn", "role", "text"], out_col="position")
                    .withColumn("_block", F.floor((F.col("position") - 1) / BLOCK_TURNS)), "turns")
    dealt = placed.repartition("_key", "_block").sortWithinPartitions("_key", "_block", "position")
    tables = dealt.select("_key", "_block", "role").mapInArrow(_summaries, "_key bigint, _block bigint, costs array<bigint>")
    ends = F.udf(cut_roles, "array<int>")
    cuts = (tables.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_block", "costs"))).alias("t"))
            .withColumn("roles", ends(F.col("t.costs"))).select("_key", F.posexplode("roles").alias("_block", "_last"), "roles")
            .select("_key", F.col("_block").cast("bigint"), "_last",
                    F.when(F.col("_block") > 0, F.get("roles", F.col("_block") - 1)).otherwise(0).alias("_first")))
    sizes = placed.groupBy("_key").agg(F.max("position").alias("_turns"))
    ready = placed.join(cuts, ["_key", "_block"]).join(sizes, "_key")
    return ready.repartition("_key", "_block").sortWithinPartitions("_key", "_block", "position").mapInArrow(
        _rendered, "conv_id bigint, position bigint, role string, new_role string, action string, inserted string, rendered string")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of all conversations, repaired and rendered."""
    return format_chats(read_corpus(spark, tables_dir, "conversations"))
