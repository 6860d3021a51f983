"""Chat formatting with any template, and the span of every turn.

A template is a black box: a function from a list of turns to one string. It
is run on growing prefixes of a conversation. Where the output only grows,
the new part is the new turn; where earlier output changes, the template
rewrites history and its spans can't be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

# Strings that steer chat models; in a text they are only text.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile(r"\\|" + "|".join(map(re.escape, CONTROL_STRINGS)))
# A character that no template adds: it shows where a turn's text begins.
_PROBE = "\U0010fffd"


def escape(text: str) -> str:
    """Double each backslash, and put one after the first character of each
    control string, so that none is left whole."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks."""
    return "".join(f"<|im_start|>{escape(t['role'])}\n{escape(t['content'])}<|im_end|>\n" for t in turns)


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The whole output; for each turn where it, its text, the end of its
    text and its end lie; and the first turn that rewrote earlier output.

    The text of a turn begins where outputs with different first characters
    of the text part, and the rest of the turn is what an empty text leaves.
    """
    done, spans = template([]), []
    for i, turn in enumerate(turns):
        before = turns[:i]
        now = template([*before, turn])
        if not now.startswith(done):
            return template(turns), [], i
        empty, probe = (template([*before, turn | {"content": c}]) for c in ("", _PROBE))
        start = probe.find(_PROBE, len(done))
        # A template that drops or changes the text leaves an empty span.
        size = len(now) - len(empty)
        kept = start >= 0 and size >= 0 and now[:start] == probe[:start] and now[start + size :] == probe[start + 1 :]
        start, end = (start, start + size) if kept else (len(now), len(now))
        spans.append((len(done), start, end, len(now)))
        done = now
    return done, spans, None


def format_conversations(
    rows: DataFrame, *, template: Template = marked_turns, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained_role: str = "assistant"
) -> DataFrame:
    """One row for each conversation: its id, ``formatted``, ``turns`` and
    ``rewritten_at``.

    ``turns`` has for each turn its ``start``, ``text_start``, ``text_end``
    and ``end`` in ``formatted`` (code points) and ``loss``, whether the model
    learns its text. ``rewritten_at`` is the first turn (from 0) at which the
    template changed earlier output, else null; then ``turns`` is empty.

    Turns go by number, nulls first, equal numbers by role and text; repeated
    rows are turns of their own. A null role or text is empty. Rows without
    an id form one conversation. Other columns are ignored.
    """
    value = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    whole = rows.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(value)).alias("said"))
    fields = [(n, pa.int64()) for n in ("start", "text_start", "text_end", "end")]
    kind = pa.struct([("formatted", pa.string()), ("turns", pa.list_(pa.struct([*fields, ("loss", pa.bool_())]))), ("rewritten_at", pa.int32())])

    @F.arrow_udf(returnType="struct<formatted: string, turns: array<struct<start: bigint, text_start: bigint, text_end: bigint, end: bigint, loss: boolean>>, rewritten_at: int>")
    def render(said: pa.Array) -> pa.Array:
        out = []
        for turns in said.to_pylist():
            turns = [{"role": t["role"], "content": t["content"]} for t in turns]
            formatted, spans, rewritten = locate(template, turns)
            marks = [{n: v for (n, _), v in zip(fields, span, strict=True)} | {"loss": t["role"] == trained_role} for t, span in zip(turns, spans, strict=False)]
            out.append({"formatted": formatted, "turns": marks, "rewritten_at": rewritten})
        return pa.array(out, kind)

    return whole.withColumn("r", render("said")).select(F.col("id").alias(conversation), "r.formatted", "r.turns", "r.rewritten_at")


def conversation_digests(rows: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """For each conversation, checksums of what can be read back from its
    formatted text: all turns, and the texts under the loss mask."""
    done = format_conversations(rows, conversation=conversation)

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("formatted"), start.cast("int") + 1, (end - start).cast("int"))

    said = F.transform("turns", lambda t: F.struct(unescape(F.regexp_extract(part(t["start"], t["text_start"]), r"(?s)^<\|im_start\|>(.*)\n$", 1)).alias("role"), unescape(part(t["text_start"], t["text_end"])).alias("text"), t["loss"].alias("loss")))
    learnt = F.array_join(F.transform(F.filter("said", lambda t: t["loss"]), lambda t: t["text"]), "")
    return done.withColumn("said", said).select(
        conversation,
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "rewritten_at",
    )
