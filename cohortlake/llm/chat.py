"""Chat formatting: records of different layouts become one conversation format with a loss mask.

A record is a JSON text. The hash of its nested field paths selects a declarative mapping to turns. The
format marks turns with control strings and escapes such strings inside texts, so that turns and trained
text can be read back exactly. Everything runs on Spark's own expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.text import let

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: Lets the reader take strings of any length; by default it gives up at 20 million characters.
_WHOLE = {"maxStringLen": str(2**31 - 1)}
#: What follows the first character of a control string of common chat templates.
_CONTROL = r"\\*(?:\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|/?SYS>)"


@dataclass(frozen=True)
class Layout:
    """How records with the given field paths hold their turns. Fields are in alphabetical order.

    Either ``items`` names an array whose elements hold a role and a text, or ``fields`` lists the role
    that each top-level text field stands for, in order. ``roles`` renames roles.
    """

    paths: str
    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def fingerprint(self) -> str:
        return hashlib.md5(self.paths.encode()).hexdigest()

    def turns(self, record: Column) -> Column:
        """The turns of a JSON text that has this layout."""
        if self.fields:
            found = F.from_json(record, ", ".join(f"`{field}` string" for field, _ in self.fields), _WHOLE)
            return F.array(*[
                F.struct(F.lit(role).alias("role"), _text(found[field]).alias("text")) for field, role in self.fields
            ])
        found = F.from_json(record, f"`{self.items}` array<struct<`{self.role}`:string,`{self.text}`:string>>", _WHOLE)
        renamed = F.create_map(*[F.lit(x) for pair in self.roles for x in pair]) if self.roles else None

        def turn(item: Column) -> Column:
            role = _text(item[self.role])
            role = F.coalesce(renamed[role], role) if renamed is not None else role
            return F.struct(role.alias("role"), _text(item[self.text]).alias("text"))

        return F.transform(found[self.items], turn)


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", items="messages", role="role", text="content"),
    Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", items="conversations", role="from", text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout("OBJECT<prompt, response>", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(
        "OBJECT<instruction, prompt, response>",
        fields=(("instruction", "system"), ("prompt", "user"), ("response", "assistant")),
    ),
)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _outline(record: Column) -> Column:
    """The JSON text with all its string values emptied, so that its size does not depend on theirs."""
    parts = F.split(F.replace(F.replace(record, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit("")), '"')
    return let(parts, lambda p: F.array_join(F.transform(
        p, lambda part, i: F.when((i % 2 == 0) | F.ltrim(F.get(p, i + 1)).startswith(":"), part).otherwise("")
    ), '"'))


def field_paths(record: Column) -> Column:
    """The nested field paths of a JSON text as one text, without the types of its values; null if it is no JSON."""
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(_outline(record))), r": [A-Z_]+(\([0-9,]+\))?(?=[,>])", "")


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """array<struct<role, text>> of a JSON text; null where no layout has the record's field paths."""
    fingerprint = F.md5(field_paths(record).cast("binary"))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        turns = F.when(fingerprint == layout.fingerprint, layout.turns(record)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more into those that have some."""
    return F.regexp_replace(text, rf"([<\[])({_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\({_CONTROL})", "$1$2")


def format_conversations(records: DataFrame, record_column: str = "record") -> DataFrame:
    """The records with ``formatted`` text and ``loss_spans``, in place of the JSON column.

    ``loss_spans`` holds start and length, in UTF-8 bytes of the formatted text, of every assistant text.
    Null texts and roles count as empty. A record that is null, no JSON or of an unknown layout gives nulls in
    both columns, and ``problem`` says so; it is null for all others, however long their texts. A record's turns are handled in one row; rows do not depend on each other.
    """
    turns = canonical_turns(F.col(record_column))
    pieces = F.transform("turns_", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("head"),
        F.concat(escape(t["text"]), F.lit(END)).alias("body"),
        (t["role"] == TRAINED_ROLE).alias("trained"),
    ))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(done: Column, p: Column) -> Column:
        start = done["at"] + F.octet_length(p["head"])
        span = F.struct(start.alias("start"), (F.octet_length(p["body"]) - len(END)).alias("length"))
        return F.struct(
            (start + F.octet_length(p["body"])).alias("at"),
            F.when(p["trained"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return (
        records.withColumn("turns_", turns)
        .withColumn("pieces_", pieces)
        .withColumn("formatted", F.array_join(F.transform("pieces_", lambda p: F.concat(p["head"], p["body"])), ""))
        .withColumn("loss_spans", F.aggregate("pieces_", empty, advance)["spans"])
        .withColumn("problem", F.when(F.col("turns_").isNull(), "unreadable record or unknown layout"))
        .drop("turns_", "pieces_", record_column)
    )


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|start\|>"), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        both = F.split(part, r"<\|message\|>|<\|end\|>")
        return F.struct(unescape(both[0]).alias("role"), unescape(both[1]).alias("text"))

    return F.transform(parts, turn)


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """array<string> of the texts under the loss mask."""
    data = F.encode(formatted, "UTF-8")
    return F.transform(spans, lambda s: unescape(F.substring(data, s["start"] + 1, s["length"]).cast("string")))
