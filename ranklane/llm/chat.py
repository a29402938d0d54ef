"""Chat formatting: conversations of typed content parts become one training
string each, with a loss mask and a list of attachments.

Every turn is written as ``<|turn|>role<|body|>content<|end|>``. Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can
imitate a control string and :func:`read_turns` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.llm.common import let

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class PartVisitor:
    """Says for each kind of content part what stands in the text and how many
    tokens it expands to. Subclass it to fit a model's encoders."""

    attachments = ("image", "audio", "document")

    def __init__(self, image_patch: int = 28, audio_tokens_per_second: float = 12.5, tokens_per_page: int = 1024):
        self.image_patch = image_patch
        self.audio_tokens_per_second = audio_tokens_per_second
        self.tokens_per_page = tokens_per_page

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def placeholder(self, part: Column) -> Column:
        return F.concat(F.lit("<|"), part["kind"], F.lit("|>"))

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.image_patch) * F.ceil(part["height"] / self.image_patch)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_tokens_per_second)

    def document(self, part: Column) -> Column:
        return part["pages"] * F.lit(self.tokens_per_page)

    def is_attachment(self, part: Column) -> Column:
        return F.coalesce(part["kind"].isin(*self.attachments), F.lit(False))

    def content(self, part: Column) -> Column:
        return F.when(self.is_attachment(part), self.placeholder(part)).otherwise(self.text(part))

    def tokens(self, part: Column) -> Column:
        sizes = F.lit(None).cast("long")
        for kind in self.attachments:
            sizes = F.when(part["kind"] == kind, getattr(self, kind)(part).cast("long")).otherwise(sizes)
        return F.coalesce(sizes, F.lit(0).cast("long"))


def text_part(text: Column) -> Column:
    """A content list holding one text part."""
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty))


def format_chats(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    parts: str = "parts",
    learned_roles: tuple[str, ...] = ("assistant",),
    visitor: PartVisitor | None = None,
) -> DataFrame:
    """One row per conversation: ``formatted``, ``n_turns``, ``loss_spans``,
    ``attachments`` and ``attachment_tokens``.

    ``parts`` is an array of content parts (see ``PART``). The i-th placeholder
    of a conversation stands for its i-th attachment. A loss span names the
    turn (from 1), its 1-based ``offset`` inside that turn's string after
    ``<|turn|>``, the 0-based ``start`` in the whole string, and the length,
    all in code points.

    Turns are ordered by ``order``, then role, then content; a null order comes
    first. Null roles, texts and part lists count as empty, unknown kinds of
    part as text, missing sizes as no tokens. Repeated rows are turns of their
    own. Rows with a null key form one conversation. Other columns are ignored.

    Turns are rendered before the shuffle; a conversation is assembled in one
    row because its result is one string.
    """
    visitor = visitor or PartVisitor()
    content = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.transform(
        F.filter(content, visitor.is_attachment),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), visitor.tokens(p).alias("tokens")),
    )
    name = F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(
        F.col(key).alias("k"),
        F.col(order).alias("o"),
        escape(name).alias("r"),
        name.isin(*learned_roles).alias("learned"),
        F.array_join(F.transform(content, visitor.content), "").alias("c"),
        attached.alias("a"),
    )
    head = F.concat(F.lit(TURN), F.col("r"), F.lit(BODY))
    rows = rows.withColumn("s", F.concat(head, F.col("c"), F.lit(END)))
    in_order = Window.partitionBy("k").orderBy(F.col("o").asc_nulls_first(), "r", "c")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "k", "s", "a", "learned",
        F.row_number().over(in_order).alias("n"),
        (F.sum(F.length("s").cast("long")).over(running) - F.length("s")).alias("before"),
        F.length(head).alias("head"),
        F.length("c").alias("size"),
    )
    turn = F.struct("n", "s", "a", "learned", "before", "head", "size")
    whole = rows.groupBy("k").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    spans = F.transform(
        F.filter("t", lambda t: t["learned"]),
        lambda t: F.struct(
            t["n"].alias("turn"),
            (t["head"] - len(TURN) + 1).alias("offset"),
            (t["before"] + t["head"]).alias("start"),
            t["size"].alias("length"),
        ),
    )
    out = whole.select(
        F.col("k").alias(key),
        F.array_join(F.col("t.s"), "").alias("formatted"),
        F.size("t").cast("long").alias("n_turns"),
        spans.alias("loss_spans"),
        F.flatten(F.col("t.a")).alias("attachments"),
    )
    return out.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def _pieces(formatted: Column) -> Column:
    return F.split(formatted, r"<\|turn\|>")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text). Placeholders stay in the text."""
    pieces = F.filter(_pieces(formatted), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(p, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, BODY, -1), END, 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    one = lambda pieces, s: unescape(F.substring(F.get(pieces, s["turn"]), s["offset"], s["length"]))
    return let(_pieces(formatted), lambda pieces: F.transform(spans, lambda s: one(pieces, s)))


def digest_chats(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what :func:`format_chats` wrote, read back
    from its strings and masks; they show that nothing was lost on the way."""
    read = formatted.select(
        key, "formatted", "attachment_tokens",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
