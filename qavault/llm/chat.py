"""Format conversations as training text with a loss mask, using built-in Spark functions.

Each turn is rendered as ``<turn><role>ROLE</role>BODY</turn>`` followed by a newline. The body is
the message's parts in order, separated by newlines: text parts verbatim, and attachments as
``<image>``, ``<audio>`` or ``<document>``. Template tags inside a role or text are escaped with a
backslash after the ``<``, even if backslashes are already present. This prevents tag injection,
leaves all other text unchanged, and can be reversed by removing one backslash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from qavault.llm.content_parts import (
    ATTACHMENT_TYPES,
    TokenCountVisitor,
    PartVisitor,
    content_part,
)

TURN_START = "<turn><role>"
BODY_START = "</role>"
TURN_END = "</turn>\n"
PART_SEPARATOR = "\n"

_TAG_LOOKAHEAD = rf"(?=\\*+/?(?:{'|'.join(('turn', 'role', *ATTACHMENT_TYPES))})>)"


def escape(text: Column) -> Column:
    """Escape chat template tags in ``text``. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


class PartTextVisitor(PartVisitor):
    """Renders a content part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit("<image>")

    def audio(self, part: Column) -> Column:
        return lit("<audio>")

    def document(self, part: Column) -> Column:
        return lit("<document>")


def to_text_messages(df: DataFrame) -> DataFrame:
    """Convert rows with a plain ``text`` column to single-part messages."""
    parts = array(content_part("text", text="text"))
    return df.select("conv_id", "turn", "role", parts.alias("parts"))


def format_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    token_counter: PartVisitor = TokenCountVisitor(),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render the conversations in ``messages`` with the chat template.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of :func:`content_part`.
    A conversation may be too long for one row, so the result has one row per ``conv_id`` and
    ``segment``, each covering ``turns_per_segment`` turn numbers. The other columns are:

    - ``text``: the rendered turns. Concatenating the segments in order gives the full conversation.
    - ``loss_spans``: ``start`` and ``length`` of each text part whose role is in ``loss_roles``.
    - ``attachments``: ``start``, ``type``, ``uri`` and expanded ``tokens`` of each placeholder.
    - ``attachment_tokens``: the total token count of the attachments.

    Positions are zero-based code point offsets. A null role, text or parts array is treated as
    empty. Rows with a null ``conv_id`` form one conversation. Rows with a null ``turn`` come last,
    in a null segment. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    turns = _format_turns(
        messages.select("conv_id", segment, "turn", "role", "parts"), token_counter
    )

    # The window and the groupBy use the same partition keys, so they share one shuffle.
    window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "body", "parts"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "start", coalesce(F.sum(length("text")).over(preceding), lit(0))
    )

    def to_spans(parts: Column, *fields: str) -> Column:
        def to_span(part: Column) -> Column:
            start = (col("start") + part["offset"]).alias("start")
            return struct(start, *(part[name].alias(name) for name in fields))

        return transform(parts, to_span)

    loss_parts = F.filter(
        "parts", lambda part: ~part["attached"] & col("role").isin(*loss_roles)
    )
    attachment_parts = F.filter("parts", lambda part: part["attached"])
    turn = struct(
        "start",
        "text",
        to_spans(loss_parts, "length").alias("loss_spans"),
        to_spans(attachment_parts, "type", "uri", "tokens").alias("attachments"),
    )
    sorted_turns = sort_array(collect_list(turn)).alias("turns")
    segments = turns.groupBy("conv_id", "segment").agg(sorted_turns)
    attachments = flatten("turns.attachments")
    token_sum = aggregate(
        attachments["tokens"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return segments.select(
        "conv_id",
        "segment",
        array_join("turns.text", "").alias("text"),
        flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        token_sum.alias("attachment_tokens"),
    )


def _format_turns(messages: DataFrame, token_counter: PartVisitor) -> DataFrame:
    """Render each message's ``body`` and ``text``, and add each part's offset within ``text``."""

    def render_part(part: Column) -> Column:
        return struct(
            PartTextVisitor().visit(part).alias("shown"),
            coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False)).alias(
                "attached"
            ),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            token_counter.visit(part).alias("tokens"),
        )

    def add_span(part: Column, index: Column) -> Column:
        base_offset = length("head") + index * len(PART_SEPARATOR)
        offset = aggregate(
            F.slice("lengths", 1, index), base_offset, lambda acc, x: acc + x
        )
        with_span = part.withField("offset", offset).withField(
            "length", get("lengths", index)
        )
        return with_span.dropFields("shown")

    role = coalesce("role", lit(""))
    rendered = messages.withColumns(
        {
            "role": role,
            "head": concat(lit(TURN_START), escape(role), lit(BODY_START)),
            "parts": coalesce(transform("parts", render_part), array()),
        }
    ).withColumns(
        {
            "body": array_join("parts.shown", PART_SEPARATOR),
            "lengths": transform("parts.shown", lambda part_text: length(part_text)),
        }
    )
    text = concat("head", "body", lit(TURN_END))
    return rendered.withColumns({"text": text, "parts": transform("parts", add_span)})


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, BODY_START, 1), lit(len(TURN_START) + 1))
        body = substring_index(turn, BODY_START, -1)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(text, (span["start"] + 1).cast("int"), span["length"]))

    return transform(loss_spans, extract_span)
