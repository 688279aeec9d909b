"""Chat examples by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and only the reply counts towards the loss.  Strings that steer a
chat template are escaped inside texts and can be restored exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What starts a control string of this or another widespread template:
#: <|...|>, <s>, </s>, [INST], [/INST]; and the escape character itself.
_CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])|\\")
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)

#: Characters of examples that a task hands on at once, about.
BATCH_CHARS = 16 << 20


def escape(text: str) -> str:
    """Put a backslash after each character that starts a control string, and
    double backslashes.  Line breaks in roles become a backslash and an n."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\|n)?", lambda m: {"\\": "\\", "n": "\n"}.get(m[1], ""), text)


def examples_of(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """Each example of a conversation as its text and the range of the reply in
    it.  Turns after the last reply end an example with an empty range, so the
    examples hold the whole conversation."""
    text, open_ = "", False
    for role, said in turns:
        one_line = escape(role).replace("\n", "\\n")
        text += f"<|turn|>{one_line}\n"
        start = len(text)
        text += f"{escape(said)}<|end|>\n"
        open_ = role != "assistant"
        if not open_:
            yield text, start, len(text) - len("<|end|>\n")
    if open_:
        yield text, len(text), len(text)


def turns_in(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted example."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def format_chats(conversations: DataFrame) -> DataFrame:
    """The examples of ``conversations`` (conv_id, turn, role, text): ``conv_id``,
    ``example`` (from 0), ``text``, and the code points ``loss_start`` to
    ``loss_end`` that are trained on.

    Turns go by number, null first, then by role and text.  Null texts and
    roles are empty; only the role ``assistant`` is trained on.  A conversation
    is formatted in one task, as its last example holds all of it; the output
    grows with the square of its turns, which is what the expansion means."""
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for conversation in (row.as_py() for batch in batches for row in batch.to_struct_array()):
            for i, (text, a, b) in enumerate(examples_of([(t["role"], t["text"]) for t in conversation["turns"]])):
                rows.append({"conv_id": conversation["conv_id"], "example": i, "text": text, "loss_start": a, "loss_end": b})
                chars += len(text)
                if chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("example", pa.int32()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
    )
    return grouped.mapInArrow(expand, "conv_id long, example int, text string, loss_start long, loss_end long")


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold: the number and digest of
    its turns, the length and digest of all text trained on, and the total length."""

    def parse(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            turns = turns_in(text)
            digest = sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
            out.append({"n": len(turns), "sha256": digest})
        return pa.array(out, pa.struct([("n", pa.int64()), ("sha256", pa.string())]))

    reply = F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    parsed = examples.select(
        "conv_id",
        "example",
        F.arrow_udf(parse, "n long, sha256 string")("text").alias("turns"),
        F.regexp_replace(reply, r"\\(\\?)", "$1").alias("reply"),
        F.length("text").alias("chars"),
    )
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), replies.alias("loss"), F.sum("chars").alias("formatted_chars")
    ).select(
        "conv_id",
        F.col("turns.n").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
