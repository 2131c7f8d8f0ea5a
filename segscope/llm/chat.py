"""Chat formatting for training, in DataFrame operations only.

A template says for each role what stands before and after a turn's text and
whether the text counts for the loss. A finite-state machine over the roles
checks the order of the turns. The result of a conversation is its list of
segments, each with its loss flag; joined, they are the training text.

The template's marks begin with ``<|``. In the texts every backslash is doubled
and ``<|`` becomes ``<\\|``, so a text can hold the marks without closing its
turn, and reading back restores it exactly.

Turns are ordered by ``turn``, then role, then text; repeated rows stay. Null
texts are empty and null roles are the role ``""``. Roles that the template
doesn't name are formatted like the others, without loss, and make the
conversation invalid. Rows without a conversation id belong to the conversation null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    before: tuple[str, str] = ("<|turn|>", "<|text|>")  # around the role
    after: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each state; a state is the last role, or "start".
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant", "tool"),
    })
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _in_order(roles: Column, template: Template) -> Column:
    """Runs the machine; a role that may not follow leads to the state "error" for good."""
    steps = [f"{state}>{role}" for state, following in template.order.items() for role in following]
    allowed = F.array(*map(F.lit, steps))
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("error")))
    return last.isin(*template.final)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, valid, segments) per conversation; segments is an array of (text, loss)."""
    role = F.coalesce("role", F.lit(""))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.before[0]), escape(t["role"]), F.lit(template.before[1]))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(t["text"]), t["role"].isin(*template.loss_roles)), part(F.lit(template.after), F.lit(False)))

    return ordered.select("conv_id", _in_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))


def joined(segments: str = "segments") -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a training text: an array of (role, text)."""
    quoted = lambda mark: "\\Q" + mark + "\\E"
    turns = F.split(formatted, quoted(template.after))
    turns = F.slice(turns, 1, F.size(turns) - 1)  # nothing stands after the last end mark

    def turn(t: Column) -> Column:
        start = len(template.before[0])
        at = F.instr(t, template.before[1])
        return F.struct(unescape(t.substr(F.lit(start + 1), at - start - 1)).alias("role"), unescape(t.substr(at + len(template.before[1]), F.length(t))).alias("text"))

    return F.transform(turns, turn)
