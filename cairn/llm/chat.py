"""Chat formatting: turn conversations into training text, with a mask of what the model should learn.

Any function from a list of turns to text can be the template; nothing is assumed about how
it works. Rendering one more turn at a time and comparing each output with the one before
shows which part belongs to which turn, and whether the template changes earlier turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

# How the default template marks turns. In a turn's own text a backslash goes before each of these, and before each backslash.
TURN_START, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"[\\:]")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:\\[\s\S]|(?! </turn>\n)[^\\])*) </turn>\n")
# Stands in for a turn's text, to see where the template puts it.
_PROBE = "\ue000"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template."""
    return "".join(
        TURN_START
        + _ROLE_CONTROL.sub(lambda found: "\\" + found[0], turn["role"])
        + ROLE_END
        + escape(turn["text"])
        + TURN_END
        for turn in turns
    )


def read_turns(formatted: str) -> Iterator[Turn]:
    """The turns in a text that the default template made."""
    at = 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        yield {"role": unescape(found[1]), "text": unescape(found[2])}
        at = found.end()


def render(turns: list[Turn], template: Template, learned_role: str = "assistant") -> dict:
    """Render a conversation turn by turn.

    Returns the ``formatted`` text, the ``spans`` of the texts of ``learned_role`` in it (start
    and end in code points) and ``rewrites_history``: whether some output did not begin with
    the one before. Then spans would be unreliable, and there are none.
    """
    before, spans, rewrites = template([]) if not turns else "", [], False
    formatted = before
    for i, turn in enumerate(turns):
        formatted = template(turns[: i + 1])
        rewrites |= not formatted.startswith(before)
        if turn["role"] == learned_role and not rewrites:
            probe = template([*turns[:i], {"role": turn["role"], "text": _PROBE}])
            start = probe.find(_PROBE, len(before))
            if start >= 0:
                spans.append({"start": start, "end": start + len(formatted) - len(probe) + len(_PROBE)})
        before = formatted
    return {"formatted": formatted, "spans": [] if rewrites else spans, "rewrites_history": rewrites}


_RENDERED = "struct<formatted: string, spans: array<struct<start: bigint, end: bigint>>, rewrites_history: boolean>"
_RENDERED_ARROW = pa.struct(
    [
        ("formatted", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("rewrites_history", pa.bool_()),
    ]
)


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``spans`` and ``rewrites_history``.

    Turns go by ``turn``; equal ones by role, then text, and a null number comes first. A null
    role or text is empty. Rows without ``conv_id`` make up one conversation. Each conversation
    is one text, so it has to fit into a task, whatever their number.
    """

    def render_all(conversations: pa.Array) -> pa.Array:
        return pa.array((render(turns.as_py(), template) for turns in conversations), _RENDERED_ARROW)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    rendered = F.arrow_udf(render_all, _RENDERED)
    return (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", rendered("turns").alias("rendered"))
        .select("conv_id", "rendered.*")
    )


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read texts of the default template back: numbers and digests of all turns and of what is learned."""

    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, learned in zip(texts.to_pylist(), spans.to_pylist()):
            turns = list(read_turns(text))
            told = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
            loss = "".join(unescape(text[span["start"] : span["end"]]) for span in learned)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (told, loss)]
            rows.append((len(turns), digests[0], len(loss), digests[1]))
        columns = zip(*rows) if rows else ((), (), (), ())
        kinds = pa.int64(), pa.string(), pa.int64(), pa.string()
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
    column = F.arrow_udf(read, "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string>")
    return formatted.select(
        "conv_id", column("formatted", "spans").alias("read"), F.char_length("formatted").cast("long").alias("formatted_chars")
    ).select("conv_id", "read.*", "formatted_chars")
