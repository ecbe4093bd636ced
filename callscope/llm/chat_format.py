"""Conversations of typed content parts as training text with a loss mask.

Each turn is written as ``<|turn|>role<|says|>content</s>``. A visitor turns every part
of the content into what stands in the text: text parts are escaped, so that no control
string in them can be taken for one of the template, and images, audio and documents
leave a placeholder. The attachments are listed in the order of their placeholders, each
with the number of tokens that its placeholder becomes. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "</s>"
#: Beginnings of strings that models read as control tokens: <|...|>, <s>, </s>, [INST] and [/INST].
FIRST, REST = r"([<\[])", r"(\||/?s>|/?INST\])"
#: Type of the column ``content``; sizes that a part does not have are null.
CONTENT = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), FIRST + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, FIRST + r"\\(\\*)" + REST, "$1$2$3")


def text_content(text: Column) -> Column:
    """Content that is one part of plain text."""
    names = ["ref", "width", "height", "seconds", "pages"]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(c) for c in names))).cast(CONTENT)


class PartVisitor:
    """Says what each kind of part becomes; subclasses may add kinds or count tokens differently.

    A method named after the kind returns the tokens of its placeholder. Missing sizes
    count as one unit.
    """

    kinds = ("image", "audio", "document")
    patch, tokens_per_second, tokens_per_page = 28, 25, 1024

    def image(self, part: Column) -> Column:
        """One token for every square patch that the picture touches."""
        sides = (F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / self.patch) for side in ("width", "height"))
        return next(sides) * next(sides)

    def audio(self, part: Column) -> Column:
        return F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0)) * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(0)) * self.tokens_per_page

    def visit(self, part: Column, learnt: Column) -> Column:
        """A segment of the text: shown, whether the loss counts it, and its attachment."""
        def segment(shown: Column, loss: Column, kind: str | None, ref: Column, tokens: Column) -> Column:
            return F.struct(
                shown.alias("shown"), loss.alias("loss"), F.lit(kind).cast("string").alias("kind"),
                ref.cast("string").alias("ref"), tokens.cast("long").alias("tokens"),
            )

        out = segment(escape(part["text"]), learnt, None, F.lit(None), F.lit(None))
        for kind in self.kinds:
            attached = segment(F.lit(f"<|{kind}|>"), F.lit(False), kind, part["ref"], getattr(self, kind)(part))
            out = F.when(part["kind"] == kind, attached).otherwise(out)
        return out

    def visit_turn(self, role: Column, content: Column) -> Column:
        """All segments of a turn; only what the assistant writes is learnt."""
        def mark(text: Column) -> Column:
            nothing = F.lit(None)
            return F.struct(text.alias("shown"), F.lit(False).alias("loss"), nothing.cast("string").alias("kind"), nothing.cast("string").alias("ref"), nothing.cast("long").alias("tokens"))

        opening = F.concat(F.lit(TURN), escape(role), F.lit(SAYS))
        return F.concat(F.array(mark(opening)), F.transform(content, lambda part: self.visit(part, role == "assistant")), F.array(mark(F.lit(END))))


def format_conversations(conversations: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role and content, see ``CONTENT``).

    - formatted: the text of all turns, in order of turn (null first, then by role and content)
    - loss: the mask, as spans (start, length) of code points, one per text part that an assistant wrote
    - attachments: kind, ref, start of the placeholder and tokens, in the order of the text
    - attachment_tokens: their sum, 0 without attachments

    Null roles, texts and contents count as empty, and a part of an unknown kind as its text.
    Repeated rows stay. Rows without conv_id make one conversation. No rows give no rows.
    """
    visitor = visitor or PartVisitor()
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(F.col("content").cast(CONTENT), F.array().cast(CONTENT)).alias("content")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    numbered = rows.withColumn("at", F.row_number().over(order))
    segments = numbered.select("conv_id", "at", F.posexplode(visitor.visit_turn(F.col("role"), F.col("content"))).alias("place", "segment"))
    segments = segments.withColumn("length", F.char_length("segment.shown").cast("long"))
    upto = F.sum("length").over(Window.partitionBy("conv_id").orderBy("at", "place"))
    placed = segments.select("conv_id", F.struct("at", "place", (upto - F.col("length")).alias("start"), "length", "segment.*").alias("segment"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("segment")).alias("segments"))

    def fields(*names: str):
        return lambda segment: F.struct(*(segment[c].alias(c) for c in names))

    return whole.select(
        "conv_id",
        F.array_join("segments.shown", "").alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["loss"]), fields("start", "length")).alias("loss"),
        F.transform(F.filter("segments", lambda s: s["kind"].isNotNull()), fields("kind", "ref", "start", "tokens")).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, n: a + n))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, with placeholders where attachments were."""
    pieces = F.split(formatted, END)
    said = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, len(TURN) + 1, 2**31 - 1), SAYS, 1)
        text = F.substring(piece, F.instr(piece, SAYS) + len(SAYS), F.lit(2**31 - 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(said, turn)


def read_learnt(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was written."""
    under = F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(under, "")
