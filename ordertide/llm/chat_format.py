"""Chat records of any known layout as training text with a loss mask.

Data sets store the same conversation as a prompt with a completion, as an
instruction with an output, or as a list of messages. The nested field paths of
a record are hashed, and the hash selects the declared mapping that turns the
record into turns of a role and a text. Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_OPTIONS = {"maxStringLen": str(2 ** 31 - 1)}


def _text(value: str | None) -> Column:
    return F.lit(value).cast("string")


def _texts(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


@dataclass(frozen=True)
class Layout:
    """How records of one kind hold their turns.

    Either ``messages`` names a list of objects with a ``role`` and a ``text``
    field, whose roles ``names`` translates; or ``parts`` lists a role and the
    fields that make up its text. Fields in ``optional`` may be missing.
    """

    name: str
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    names: dict[str, str] = field(default_factory=dict)
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[set[str], set[str]]:
        """Required and optional field paths; an empty list of messages has no fields inside."""
        if self.messages:
            return {self.messages}, {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        every = {f for _, fields in self.parts for f in fields}
        return every - set(self.optional), set(self.optional)

    def mappings(self) -> list[Column]:
        """The hash of each set of paths that a record of this layout can have, with how to read it."""
        required, optional = self.paths()
        rows = []
        for chosen in chain.from_iterable(combinations(sorted(optional), n) for n in range(len(optional) + 1)):
            present = required | set(chosen)
            parts = [(role, [f for f in fields if f in present]) for role, fields in self.parts]
            rows.append(F.struct(
                _fingerprint(_texts(present)).alias("fingerprint"), F.lit(self.name).alias("layout"), _text(self.messages).alias("list_field"),
                _text(self.role).alias("role_field"), _text(self.text).alias("text_field"),
                F.map_from_arrays(_texts(self.names), _texts(self.names.values())).alias("role_names"),
                F.array(*[F.struct(F.lit(role).alias("role"), _texts(fields).alias("fields")) for role, fields in parts if fields])
                .cast("array<struct<role:string,fields:array<string>>>").alias("parts")))
        return rows


LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
    Layout("completion", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("response", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
)


def _messages(value: Column) -> Column:
    return F.from_json(value, "array<map<string,string>>", _OPTIONS)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout`` and ``turns`` (role and text) of each row of ``records``, whose ``record`` is a JSON object.

    Fields that no layout knows are ignored. A null text or role becomes empty;
    of several fields that make up a text, null and empty ones are left out. A
    record that is null, no JSON object or of no known layout has a null
    ``layout`` and no turns. Repeated rows each give a row; other columns are
    left behind.
    """
    known = sorted(set().union(*(set().union(*layout.paths()) for layout in layouts)))
    lists = sorted({layout.messages for layout in layouts if layout.messages})
    read = records.select("conv_id", F.from_json("record", "map<string,string>", _OPTIONS).alias("fields"))
    inner = [F.transform(F.flatten(F.transform(_messages(F.col("fields")[name]), F.map_keys)), lambda key, name=name: F.concat(F.lit(f"{name}[]."), key)) for name in lists]
    paths = F.concat(F.map_keys("fields"), *[F.coalesce(keys, _texts([])) for keys in inner])
    read = read.withColumn("fingerprint", _fingerprint(F.array_intersect(paths, _texts(known))))
    mappings = records.sparkSession.range(1).select(F.inline(F.array(*[row for layout in layouts for row in layout.mappings()])))
    mapped = read.join(F.broadcast(mappings), "fingerprint", "left")  # a few rows for each declared layout

    def message(m: Column) -> Column:
        role = F.try_element_at(m, F.col("role_field"))
        return F.struct(F.coalesce(F.try_element_at("role_names", role), role, F.lit("")).alias("role"),
                        F.coalesce(F.try_element_at(m, F.col("text_field")), F.lit("")).alias("text"))

    def part(p: Column) -> Column:
        texts = F.transform(p["fields"], lambda name: F.try_element_at("fields", name))
        return F.struct(p["role"].alias("role"), F.array_join(F.filter(texts, lambda t: t != ""), "\n\n").alias("text"))

    turns = F.when(F.col("list_field").isNotNull(), F.transform(_messages(F.try_element_at("fields", F.col("list_field"))), message)).otherwise(F.transform("parts", part))
    return mapped.select("conv_id", "layout", F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))


def escaped(text: Column) -> Column:
    """``text`` without any control string: a backslash more between ``<`` and ``|``, which :func:`unescaped` takes away."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` as ``pieces``: texts that joined make the training text, each with whether it counts for the loss.

    What assistants say counts, and nothing else. Roles are URL-encoded, which leaves the usual ones as they are.
    """
    def turn(t: Column) -> Column:
        said = t["role"] == "assistant"
        return F.array(F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(t["text"]).alias("text"), said.alias("loss")),
                       F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))

    return chats.select("conv_id", "layout", F.flatten(F.transform("turns", turn)).alias("pieces"))


def read_turns(text: Column) -> Column:
    """The turns of a training text, as they were before it was formatted."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(f"\n{END}\n"))
        return F.struct(F.url_decode(role).alias("role"), unescaped(said).alias("text"))

    return F.transform(F.filter(F.split(text, START.replace("|", r"\|")), lambda part: part != ""), turn)


def chat_digests(records: DataFrame) -> DataFrame:
    """Each record formatted and read back: its turns, and the text under the loss mask, as sizes and digests."""
    texts = formatted(canonical_turns(records)).select(
        "conv_id", F.array_join("pieces.text", "").alias("whole"), F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return texts.withColumn("turns", read_turns(F.col("whole"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("whole").cast("long").alias("formatted_chars"))
