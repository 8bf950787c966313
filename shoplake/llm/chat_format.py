"""Format conversations with typed content parts as training text with a loss mask.

A visitor turns each part of a turn into text: its own text, or a placeholder
for an image, sound or document, whose reference and token count are recorded.
Control strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:bigint,height:bigint,seconds:double,pages:bigint>"

#: Control strings of the template: what opens and closes a turn of each role.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER_ROLE = ("[ROLE]", "[/ROLE]", "[/TURN]")
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}

# every control string is one of these brackets and then one of these ends
_CONTROL = r"(/?(?:SYS|INST|ROLE)\]|/TURN\]|/?s>|image>|audio>|document>)"


def escape(text: Column) -> Column:
    """Put a backslash after the bracket of every control string, also where some stand there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


class PartVisitor:
    """What each kind of part becomes in the text, and how many tokens its placeholder expands to."""

    def __init__(self, patch: int = 28, audio_tokens_per_second: int = 25, tokens_per_page: int = 256):
        self.patch, self.per_second, self.per_page = patch, audio_tokens_per_second, tokens_per_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.coalesce(part["text"], F.lit("")), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["image"]), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["audio"]), F.ceil(part["seconds"] * self.per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["document"]), part["pages"] * self.per_page

    def visit(self, part: Column) -> Column:
        """(output, attachment) of a part; a kind that is null or unknown counts as text."""
        def shaped(text: Column, ref: Column, tokens: Column) -> Column:
            return F.struct(text.alias("output"), F.when(ref, F.struct(
                part["kind"].alias("kind"), part["ref"].alias("ref"),
                F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("bigint").alias("tokens"))).alias("attachment"))

        result = shaped(*self._with(self.text(part), F.lit(False)))
        for kind in PLACEHOLDERS:
            result = F.when(part["kind"] == kind, shaped(*self._with(getattr(self, kind)(part), F.lit(True)))).otherwise(result)
        return result

    @staticmethod
    def _with(visited: tuple[Column, Column], attached: Column) -> tuple[Column, Column, Column]:
        return visited[0], attached, visited[1]


def text_part(text: Column) -> Column:
    """The parts of a turn that is nothing but this text."""
    nothing = {"ref": "string", "width": "bigint", "height": "bigint", "seconds": "double", "pages": "bigint"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]))


def _content(visited: Column) -> Column:
    """The joined outputs of a turn's parts, with texts escaped.

    Neighbouring texts are joined first, as a control string can begin in one and end in the next.
    """
    def add(found: Column, part: Column) -> Column:
        longer = F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(F.concat(F.element_at(found, -1), part["output"])))
        return F.when(part["attachment"].isNull(), longer).otherwise(F.concat(found, F.array(part["output"], F.lit(""))))

    texts = F.aggregate(visited, F.array(F.lit("")), add)  # every second one is a placeholder
    return F.array_join(F.transform(texts, lambda x, i: F.when(i % 2 == 0, escape(x)).otherwise(x)), "")


def _opening(role: Column) -> Column:
    other = F.concat(F.lit(OTHER_ROLE[0]), escape(F.coalesce(role, F.lit(""))), F.lit(OTHER_ROLE[1]))
    for name, (opening, _) in MARKS.items():
        other = F.when(role == name, F.lit(opening)).otherwise(other)
    return other


def _closing(role: Column) -> Column:
    other = F.lit(OTHER_ROLE[2])
    for name, (_, closing) in MARKS.items():
        other = F.when(role == name, F.lit(closing)).otherwise(other)
    return other


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``attachments``.

    ``turns`` has a row per turn with an array of parts. ``loss_spans`` are the
    character ranges of assistant content in ``formatted``; ``attachments`` lists
    kind, reference and token count in the order of their placeholders. Turns are
    ordered by number (null first), then role and content, so ties have a fixed
    order; repeated rows are turns of their own. A null role reads back as an empty
    one, null parts as no content. An empty table gives no rows. A conversation is
    one training sample and one row.
    """
    visitor = visitor or PartVisitor()
    rows = turns.select(F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.transform(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), visitor.visit).alias("visited"))
    rows = rows.select("id", "turn", "role", _opening(F.col("role")).alias("opening"),
                       _content(F.col("visited")).alias("content"),
                       F.filter(F.transform("visited", lambda x: x["attachment"]), lambda x: x.isNotNull()).alias("attached"),
                       _closing(F.col("role")).alias("closing"))
    written = F.length("opening") + F.length("content") + F.length("closing")
    in_order = Window.partitionBy("id").orderBy("turn", "role", "content", F.to_json("attached"))
    rows = rows.withColumn("end", F.sum(written.cast("bigint")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    content_end = F.col("end") - F.length("closing")
    rows = rows.select("id", F.struct(
        "end", F.concat("opening", "content", "closing").alias("text"), "attached",
        F.when(F.col("role") == "assistant", F.struct((content_end - F.length("content")).alias("start"),
                                                      content_end.alias("end"))).alias("loss")).alias("piece"))
    joined = rows.groupBy("id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return joined.select(
        F.col("id").alias(conv_id), F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("formatted"),
        F.filter(F.transform("pieces", lambda x: x["loss"]), lambda x: x.isNotNull()).alias("loss_spans"),
        F.flatten(F.transform("pieces", lambda x: x["attached"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text; placeholders stay as they are."""
    turn = (r"(?s)(\[SYS\]|\[INST\]|<s>|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>|\[/TURN\])")
    opening, other, text = (F.regexp_extract_all(formatted, F.lit(turn), F.lit(k)) for k in (1, 2, 3))

    def role(mark: Column, name: Column) -> Column:
        found = unescape(F.coalesce(name, F.lit("")))
        for known, (opened, _) in MARKS.items():
            found = F.when(mark == opened, F.lit(known)).otherwise(found)
        return found

    marks = F.arrays_zip(opening.alias("mark"), other.alias("name"), text.alias("text"))
    return F.transform(marks, lambda x: F.struct(role(x["mark"], x["name"]).alias("role"), unescape(x["text"]).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda x: unescape(
        F.substring(formatted, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what can be read back from the output.

    Digests are SHA-256 in lower-case hex: of each turn's role and text, both
    followed by a line feed, and of all text under the loss mask.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    turn_lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turn_lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")
