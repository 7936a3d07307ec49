"""Chat formatting: conversations become text segments with loss flags, by a declarative template."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: role: (what opens a turn, what closes it, whether its text counts towards the loss)
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
#: Turns of any other role: the role stands before the text, parted from it by ``NAME_END``.
OTHER_OPEN, NAME_END, OTHER_CLOSE = "<turn>", "<|>", "</turn>"
#: (state, role): next state. Every other step makes the conversation invalid.
STEPS = {
    ("start", "system"): "system",
    ("start", "user"): "user",
    ("system", "user"): "user",
    ("user", "assistant"): "assistant",
    ("assistant", "user"): "user",
}
FINAL_STATE = "assistant"

_OPENS = [x[0] for x in TEMPLATE.values()] + [OTHER_OPEN]
_CLOSES = [x[1] for x in TEMPLATE.values()] + [OTHER_CLOSE]
_TAILS = "|".join(re.escape(x[1:]) for x in [*_OPENS, *_CLOSES, NAME_END])
_HEADS = "[" + re.escape("".join(sorted({x[0] for x in [*_OPENS, *_CLOSES, NAME_END]}))) + "]"


def escape(text: Column) -> Column:
    r"""``text`` without control strings: each gets one backslash after its first character (``[INST]``: ``[\INST]``)."""
    return F.regexp_replace(text, rf"({_HEADS})(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"({_HEADS})\\(\\*)({_TAILS})", "$1$2$3")


def _pick(role: Column, values: dict, other: Column) -> Column:
    picked = other
    for name, value in values.items():
        picked = F.when(role == name, F.lit(value)).otherwise(picked)
    return picked


def _next_state(state: Column, turn: Column) -> Column:
    step = F.lit("invalid")
    for (before, role), after in STEPS.items():
        step = F.when((state == before) & (turn["role"] == role), F.lit(after)).otherwise(step)
    return step


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, valid, segments`` for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn`` (null first), equal ones by role and text; repeated rows are turns
    of their own. Null roles and texts are empty. ``segments`` is an array of
    ``struct<text, loss>``; joined, they give the formatted text. ``valid`` tells whether
    the roles follow ``STEPS`` to ``FINAL_STATE``; other conversations are formatted too.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def pieces(turn: Column) -> Column:
        role = turn["role"]
        before = _pick(role, {k: v[0] for k, v in TEMPLATE.items()}, F.concat(F.lit(OTHER_OPEN), escape(role), F.lit(NAME_END)))
        after = _pick(role, {k: v[1] for k, v in TEMPLATE.items()}, F.lit(OTHER_CLOSE))
        counts = _pick(role, {k: v[2] for k, v in TEMPLATE.items()}, F.lit(False))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in ((before, F.lit(False)), (escape(turn["text"]), counts), (after, F.lit(False)))])

    state = F.aggregate("turns", F.lit("start"), _next_state)
    return talks.select("conv_id", (state == FINAL_STATE).alias("valid"), F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The ``struct<role, text>`` of each turn in a formatted text."""
    opens, closes = ("|".join(map(re.escape, x)) for x in (_OPENS, _CLOSES))
    whole = F.regexp_extract_all(formatted, F.lit(f"(?s)(?:{opens}).*?(?:{closes})"), F.lit(0))

    def parts(turn: Column) -> Column:
        name_and_text = F.substr(turn, F.lit(len(OTHER_OPEN) + 1), F.length(turn) - len(OTHER_OPEN) - len(OTHER_CLOSE))
        role = F.substring_index(name_and_text, NAME_END, 1)
        text = F.substr(name_and_text, F.length(role) + len(NAME_END) + 1)
        role = unescape(role)
        for name, (before, after, _) in TEMPLATE.items():
            fits = F.startswith(turn, F.lit(before))
            role = F.when(fits, F.lit(name)).otherwise(role)
            text = F.when(fits, F.substr(turn, F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(whole, parts)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads the output back: turns, text under the loss mask, and length of each conversation."""
    out = format_conversations(turns).withColumn("formatted", formatted_text("segments"))
    out = out.withColumn("read", read_turns(F.col("formatted")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.withColumn("loss_text", loss).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
