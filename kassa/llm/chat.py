"""Chat formatting: one training example for each reply, with all turns before it as its context.

Turns are marked with control strings. Where a text itself contains control strings, of this template or of another
common one, a backslash is slipped into them, and taken out again on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tables import rows

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"(?=\||/?s>|/?(?:INST|SYS)\]|</?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

EXAMPLES = "conv_id long, turn long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def marked(role: str, text: str) -> tuple[str, str]:
    """The opening of a turn, and its escaped text."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{START}{name}\n", escape(text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted example."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def training_examples(conversations: DataFrame, target: str = "assistant") -> DataFrame:
    """Examples from ``conversations`` (conv_id, turn, role, text): (conv_id, turn, text, loss_start, loss_end).

    Every turn of the role ``target`` becomes an example that ends with it; only the characters from loss_start to loss_end,
    its text, are to be learned. What follows a conversation's last reply, or a conversation without one, is kept as an example
    without anything to learn. Turns are sorted by turn, then role and text. Null roles and texts count as empty, and rows with a
    null conv_id form one conversation. A task holds one example at a time, however many turns there are.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def examples(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, context, last, open_ended = object(), "", None, False
        for batch in source:
            for conv, turn, role, text in rows(batch):
                if conv != now:
                    if open_ended:
                        yield now, last, context, 0, 0
                    now, context = conv, ""
                before, body = marked(role or "", text or "")
                start = len(context) + len(before)
                context = f"{context}{before}{body}{END}"
                last, open_ended = turn, role != target
                if role == target:
                    yield conv, turn, context, start, start + len(body)
        if open_ended:
            yield now, last, context, 0, 0

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for example in examples(source):
            held.append(example)
            size += len(example[2])
            if size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, EXAMPLES)


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: its turns, and the text to be learned from it.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars, loss_sha256 and
    formatted_chars. An example tells the length of its own digest's input; the longest one has every turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("chars", pa.int64()), ("learned", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())])

    def parsed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for conv, turn, text, start, end in rows(batch, 1):
                turns = read_turns(text)
                digest = hashlib.sha256()
                for role, said in turns:
                    digest.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((conv, turn, len(text), unescape(text[start:end]), len(turns), digest.hexdigest()), schema)], schema=schema)

    read = examples.mapInArrow(parsed, "conv_id long, turn long, chars long, learned string, n_turns long, turns_sha256 string")
    learned = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n_turns", "learned"))), lambda x: x["learned"]), "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max_by("turns_sha256", "n_turns").alias("turns_sha256"), learned.alias("learned"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
