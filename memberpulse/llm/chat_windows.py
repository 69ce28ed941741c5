"""Chat conversations as training texts within a token budget, with a mask of what to learn.

A turn is written as `<|im_start|>role`, a new line, its text, `<|im_end|>` and a
new line. A control string inside a text gets a backslash between `<` and `|`
(one more if it has some), so no text can end its own turn and reading back
restores it.

A conversation longer than the budget is cut between turns. Each further text
begins with the system turn and a few turns from before the cut. Those are
there to be read; what is learned from is each assistant text, once.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from memberpulse.llm.chunks import TokenCounter
from memberpulse.llm.common import joined_digests, record_batch, row_slices

START, END = "<|im_start|>", "<|im_end|>"
#: Turns of one conversation that a task works through; longer ones go on in another task.
PART = 4096
#: Turns before such a border that the next task may repeat.
REPEATABLE = 16
STEP_BYTES = 8_000_000

_WINDOWS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                      ("n_tokens", pa.int64()), ("repeated", pa.int32()),
                      ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_TURNS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("window", pa.int64()), ("n", pa.int32()), ("role", pa.string()),
                    ("text", pa.string()), ("learned", pa.bool_()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(role)}\n{escape(text)}{END}\n"


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of what `format_turn` wrote, with or without the markers."""
    role, _, text = turn.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


@dataclass
class Turn:
    role: str
    written: str
    tokens: int
    known: bool  # stands in an earlier part of the conversation
    start: int = 0  # tokens of all turns before it


def windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Cut turns into spans of at most `budget` tokens: the turns each repeats, and its new ones.

    A span is chosen by the tokens summed up to each turn. A turn is never cut, so
    one that is longer than the budget stands alone behind the system turn.
    """
    system, recent, repeated, fresh = None, deque(), [], []
    upto = base = room = 0
    for turn in turns:
        turn.start, upto = upto, upto + turn.tokens
        if not turn.known and (not fresh or upto - base > room):
            if fresh:
                yield repeated, fresh
            room = budget - (system.tokens if system else 0)
            while recent and (turn.start - recent[0].start > history or upto - recent[0].start > room):
                recent.popleft()
            repeated, fresh = ([system] if system else []) + list(recent), []
            base = recent[0].start if recent else turn.start
        if not turn.known:
            fresh.append(turn)
        if turn.role == "system" and system is None:
            system = turn
        else:
            recent.append(turn)
            while upto - recent[0].start > history and len(recent) > 1:
                recent.popleft()
    if fresh:
        yield repeated, fresh


def _parts(conversations: DataFrame) -> DataFrame:
    """`conv_id, part, turn, role, text, known`: turns by part, with those that a later part repeats."""
    number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.floor(number / PART).alias("part"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("known"))
    later = turns.where(f"part > 0 OR turn < 0").select("conv_id", "part").distinct()
    system = (turns.where("role = 'system'").groupBy("conv_id")
              .agg(F.min(F.struct("turn", "role", "text", "part")).alias("first")))
    systems = (later.join(system, "conv_id").where("part > first.part")
               .select("conv_id", "part", "first.turn", "first.role", "first.text", F.lit(True).alias("known")))
    before = (turns.where(f"turn >= (part + 1) * {PART} - {REPEATABLE}").withColumn("part", F.col("part") + 1)
              .withColumn("known", F.lit(True)).join(later, ["conv_id", "part"], "left_semi"))
    return turns.unionByName(systems).unionByName(before)


def format_conversations(conversations: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training texts of `conversations` (`conv_id, turn, role, text`), in order of `part` and `window`.

    `repeated` turns at the beginning of a text stand in an earlier one too;
    `learned` has the first character and the end of each text to learn from.
    `history` is the most tokens to repeat besides the system turn.

    Turns go by number (a missing one as before turn 0), then role and text; a
    repeated row is a turn of its own. A missing role or text is empty, a missing
    `conv_id` is one conversation. Other columns are left out.
    """
    with open(tokenizer_path, "rb") as file:
        definition = conversations.sparkSession.sparkContext.broadcast(file.read())

    def turns(batches):
        counter = TokenCounter.of(definition.value)
        for batch in batches:
            for some in row_slices(batch, 4, STEP_BYTES):
                conv_id, part, _, role, text, known = (c.to_pylist() for c in some.columns)
                written = list(map(format_turn, role, text))
                yield from zip(conv_id, part, map(Turn, role, written, counter.count(written), known))

    def build(batches):
        made, size = [], 0
        for (conv_id, part), some in groupby(turns(batches), lambda row: row[:2]):
            for i, (repeated, fresh) in enumerate(windows((x[2] for x in some), budget, history)):
                learned, at = [], sum(len(x.written) for x in repeated)
                for turn in fresh:
                    if turn.role == "assistant":
                        learned.append({"start": at + turn.written.index("\n") + 1, "end": at + len(turn.written) - len(END) - 1})
                    at += len(turn.written)
                both = repeated + fresh
                made.append((conv_id, part, i, "".join(x.written for x in both), sum(x.tokens for x in both), len(repeated), learned))
                size += at
                if size > STEP_BYTES:
                    yield record_batch(made, _WINDOWS)
                    made, size = [], 0
        if made:
            yield record_batch(made, _WINDOWS)

    order = ["conv_id", "part", F.col("turn").asc_nulls_first(), "role", "text"]
    return _parts(conversations).repartition("conv_id", "part").sortWithinPartitions(*order).mapInArrow(build, from_arrow_schema(_WINDOWS))


def read_conversations(texts: DataFrame) -> DataFrame:
    """The turns that `format_conversations` wrote, each once, with order `part, window, n`.

    `learned` tells whether the mask covers the text. `formatted_chars` is the
    length of all that was written since the turn before, repeated turns included.
    """
    def read(batches):
        for batch in batches:
            for some in row_slices(batch, 3, STEP_BYTES):
                turns = []
                for conv_id, part, window, text, _, repeated, learned in zip(*(c.to_pylist() for c in some.columns)):
                    starts, at, told = {x["start"]: x["end"] for x in learned}, 0, 0
                    for n, turn in enumerate(text.split(START)[1:]):
                        first = at + len(START) + turn.index("\n") + 1
                        at += len(START) + len(turn)
                        if n >= repeated:
                            role, said = read_turn(turn)
                            masked = starts.get(first) == at - len(END) - 1
                            turns.append((conv_id, part, window, n, role, said, masked, at - told))
                            told = at
                if turns:
                    yield record_batch(turns, _TURNS)

    return texts.mapInArrow(read, from_arrow_schema(_TURNS))


def conversation_digests(texts: DataFrame) -> DataFrame:
    """What can be read back from the texts of each conversation: turns, and what is learned from."""
    said = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    turns = read_conversations(texts).withColumns({"turns": said, "loss": F.when(F.col("learned"), F.col("text")).otherwise("")})
    return (joined_digests(turns, "conv_id", ["part", "window", "n"], ["turns", "loss"], ["formatted_chars"])
            .select("conv_id", F.col("n_rows").alias("n_turns"), "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))
