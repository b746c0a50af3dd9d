"""Chat transcripts as training text with a loss mask.

A declarative template says which roles may follow which, how a turn is marked,
and which roles are learned from.  Control strings inside texts are escaped, so
the marks can only come from the template and a transcript can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` maps a role, or "start", to the roles that may come next."""

    before_role: str = "<|turn|>"
    before_text: str = "<|says|>"
    after_text: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    # Strings that mean something to common chat tokenizers.
    control: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
        }
    )


CHAT = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    r"""Put ``\`` into every control string after its first character, and before every ``\``."""
    firsts = "|".join(
        f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in sorted(template.control, key=len, reverse=True)
    )
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({firsts})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles: the last role, or null after a forbidden move."""

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, following in template.moves.items():
            allowed = allowed | ((state == role) & turn["role"].isin(*following))
        return F.when(allowed, turn["role"])

    return F.aggregate(turns, F.lit(START), step)


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: conv_id, valid and segments (text, learned).

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns stand in the order of (turn, role, text), nulls first.  A null role
    or text is empty.  ``valid`` says whether the roles keep to the template's
    moves; transcripts that do not are formatted all the same.  The segments of
    a conversation joined together are its training text, so a conversation
    must fit one row.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    empty = F.lit("")
    no, yes = F.lit(False), F.lit(True)

    def segments(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], empty), F.coalesce(turn["text"], empty)
        opening = F.concat(F.lit(template.before_role), escape(role, template), F.lit(template.before_text))
        return F.array(
            F.struct(opening.alias("text"), no.alias("learned")),
            F.struct(escape(text, template).alias("text"), F.when(role.isin(*template.learned), yes).otherwise(no).alias("learned")),
            F.struct(F.lit(template.after_text).alias("text"), no.alias("learned")),
        )

    return ordered.select(
        "conv_id",
        _final_state(F.col("turns"), template).isNotNull().alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_back(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) of a formatted transcript."""
    marks = [re.escape(m) for m in (template.before_role, template.before_text, template.after_text)]
    whole = "(?s)" + marks[0] + "(.*?)" + marks[1] + "(.*?)" + marks[2]
    roles, texts = (F.regexp_extract_all(formatted, F.lit(whole), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Size and SHA-256 digests of every formatted conversation, read back from the output.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (the unescaped text under the loss mask),
    formatted_chars and valid.
    """
    chats = format_chats(turns, template).select(
        "conv_id", "valid", F.concat_ws("", F.transform("segments", lambda s: s["text"])).alias("formatted"),
        F.concat_ws("", F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"]))).alias("loss"),
    ).withColumn("turns", read_back(F.col("formatted"), template))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
