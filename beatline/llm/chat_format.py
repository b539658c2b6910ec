"""Chat records of many layouts in one training format.

Sources keep conversations as lists of messages, as prompts with their answers, as
instructions, or as one row per turn.  A record's layout shows in which nested
fields are filled: their paths are hashed to a fingerprint, and the fingerprint
selects a declarative mapping to canonical turns.  A layout is added to ``LAYOUTS``
without new code.  All steps are DataFrame expressions.

The format marks where a turn begins, where its text begins and where it ends.
Control strings that occur inside a role or a text are escaped, so a text can never
end its own turn, and reading the format back gives every text unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEGIN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows "<" or "[" in the control strings of common chat templates.
CONTROLS = [r"\|[A-Za-z0-9_]+\|>", r"/?s>", r"/?INST\]", r"/?SYS>>", r"/?(?:start|end)_of_turn>", r"/?(?:bos|eos|pad|unk)>"]
_CONTROL = "(?:" + "|".join(CONTROLS) + ")"

LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How one kind of record holds its turns.

    ``turns`` pairs a role with the fields that make up its text, joined by a
    blank line; in a layout with ``items``, a field that holds a list of structs,
    role and text are fields of each item.  ``order`` places a record among those
    of its conversation.  A record has this layout if at least one field of
    ``needs`` and no field of another layout is filled.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str | None = None
    role: str | None = None
    text: str | None = None
    order: str | None = None
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> list[str]:
        if self.items:
            return [f"{self.items}.{self.role}", f"{self.items}.{self.text}"]
        own = [self.role, self.text, self.order] if self.role else [f for _, fields in self.turns for f in fields]
        return [p for p in own if p]


LAYOUTS = [
    Layout("turn rows", role="role", text="text", order="turn"),
    Layout("messages", items="messages", role="role", text="content"),
    Layout("speakers", items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt and completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
]

TURN = "struct<place:bigint,role:string,text:string>"


def _filled(schema: T.StructType, path: str) -> Column | None:
    """Whether the field at ``path`` holds a value; None if records have no such field."""
    name, _, inner = path.partition(".")
    kind = schema[name].dataType if name in schema.names else None
    if kind is None or not inner:
        return None if kind is None or isinstance(kind, (T.ArrayType, T.StructType, T.MapType)) else F.col(name).isNotNull()
    items = isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and inner in kind.elementType.names
    return F.exists(name, lambda item: item[inner].isNotNull()) if items else None


def fingerprint(schema: T.StructType, layouts: list[Layout]) -> Column:
    """A hash of the paths of all filled fields that any layout knows; other fields do not count."""
    known = sorted({p for layout in layouts for p in layout.paths()})
    filled = [(p, _filled(schema, p)) for p in known]
    return F.xxhash64(F.concat_ws(",", *[F.when(there, F.lit(p)) for p, there in filled if there is not None]))


def _fingerprints(layout: Layout) -> list[Column]:
    """The fingerprints of records with this layout: any of its fields may be null, but not all."""
    paths = sorted(set(layout.paths()))
    return [F.xxhash64(F.lit(",".join(some))) for size in range(1, len(paths) + 1) for some in combinations(paths, size)]


def _turns(schema: T.StructType, layout: Layout) -> Column | None:
    """The turns of a record with this layout, as ``TURN`` structs; None if its fields are missing from the table."""
    has = lambda name: name in schema.names
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    role = lambda value: F.coalesce(F.create_map(*[F.lit(x) for pair in layout.roles.items() for x in pair])[value], value, F.lit("")) if layout.roles else text(value)
    if layout.items:
        if any(_filled(schema, p) is None for p in layout.paths()):
            return None
        return F.transform(layout.items, lambda item, i: F.struct(i.cast("long").alias("place"), role(item[layout.role]).alias("role"), text(item[layout.text]).alias("text"))).cast(f"array<{TURN}>")
    if layout.role:
        if not has(layout.role) or not has(layout.text):
            return None
        place = F.col(layout.order).try_cast("long") if has(layout.order) else F.lit(None).cast("long")
        return F.array(F.struct(place.alias("place"), role(F.col(layout.role)).alias("role"), text(F.col(layout.text)).alias("text"))).cast(f"array<{TURN}>")
    turns = []
    for place, (who, fields) in enumerate(layout.turns):
        fields = [F.col(f).cast("string") for f in fields if has(f)]
        if fields:
            # A prompt and its answer are turns even when null; a system text or an input is optional.
            turn = F.struct(F.lit(place).cast("long").alias("place"), F.lit(who).alias("role"), F.concat_ws("\n\n", *fields).alias("text"))
            turns.append(F.when(F.coalesce(*fields).isNotNull(), turn) if who == "system" else turn)
        elif who != "system":
            return None
    return F.array_compact(F.array(*turns)).cast(f"array<{TURN}>")


def canonical_turns(records: DataFrame, id_col: str = "conv_id", layouts: list[Layout] | None = None) -> DataFrame:
    """The id, ``layout`` and ``turns`` of every record; its fingerprint selects the mapping.

    Null texts and roles count as empty.  A record with nothing but nulls has the
    first layout that the table has fields for.  If no single layout knows all of its filled
    fields, it has a null ``layout`` and no turns.  Columns that no layout knows
    are ignored.
    """
    usable = [(layout, own) for layout in layouts or LAYOUTS if (own := _turns(records.schema, layout)) is not None]
    chosen, turns = F.lit(None).cast("string"), F.array().cast(f"array<{TURN}>")
    for k, (layout, own) in reversed(list(enumerate(usable))):
        fits = F.col("_fingerprint").isin(*_fingerprints(layout), *([] if k else [F.xxhash64(F.lit(""))]))
        chosen, turns = F.when(fits, F.lit(layout.name)).otherwise(chosen), F.when(fits, own).otherwise(turns)
    return (records.withColumn("_fingerprint", fingerprint(records.schema, layouts or LAYOUTS))
            .select(F.col(id_col).alias("_id"), chosen.alias("layout"), turns.alias("turns")).withColumnRenamed("_id", id_col))


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every control string, however many it has."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_chats(records: DataFrame, id_col: str = "conv_id", layouts: list[Layout] | None = None) -> DataFrame:
    """One row per conversation: the id, ``formatted``, and ``learned``, the spans of the text that a model learns to write.

    Records with one id belong to one conversation, null included.  Turns follow
    each other by place, then role, then text, so repeated rows stay and a rerun gives the same
    order.  Spans are code points of ``formatted``, end exclusive, and hold the
    texts of the assistant without any mark.  An id whose records have no turns
    gives an empty text.
    """
    piece = F.concat(F.lit(BEGIN), escape(F.col("turn.role")), F.lit(TEXT), escape(F.col("turn.text")), F.lit(END))
    rows = canonical_turns(records, id_col, layouts).select(F.col(id_col).alias("_id"), F.explode_outer("turns").alias("turn"))
    order = Window.partitionBy("_id").orderBy("turn.place", "turn.role", "turn.text")
    end = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
    # Turns are put in order before they are formatted, so their text is shuffled once.
    placed = rows.withColumn("no", F.row_number().over(order)).withColumn("piece", F.coalesce(piece, F.lit(""))).withColumn("end", end)
    span = F.struct((F.col("end") - F.length(escape(F.col("turn.text")))).alias("start"), "end")
    whole = F.array_sort(F.collect_list(F.struct("no", "piece", F.when(F.col("turn.role") == LEARNED_ROLE, span).alias("span"))))
    return (placed.groupBy("_id").agg(whole.alias("all"))
            .select(F.col("_id").alias(id_col), F.array_join("all.piece", "").alias("formatted"), F.array_compact("all.span").alias("learned")))


def read_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``learned_texts`` to formatted conversations, read from the format alone."""
    part = lambda turn, k: unescape(F.element_at(F.split(turn, TEXT.replace("|", r"\|"), 2), k))
    pieces = F.split("formatted", END.replace("|", r"\|"))
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                        lambda p: F.struct(part(F.substr(p, F.lit(len(BEGIN) + 1)), 1).alias("role"), part(p, 2).alias("text")))
    learned = F.transform("learned", lambda s: unescape(F.substr(F.col("formatted"), s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return chats.withColumn("turns", turns).withColumn("learned_texts", learned)


def chat_report(records: DataFrame, id_col: str = "conv_id", layouts: list[Layout] | None = None) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, learned text and formatted length, with digests."""
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read_chats(format_chats(records, id_col, layouts)).withColumn("_learned", F.array_join("learned_texts", ""))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"), digest(spoken).alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), digest(F.col("_learned")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
