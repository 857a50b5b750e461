"""Format conversations as training text with a loss mask, and parse them back, using built-in Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upswell.llm.columns import evaluate_once, or_empty
from upswell.operators.skew import SkewAwareWindow

_ESCAPE = "\\"
_POSITION_COLUMNS = ["unplaced", "turn"]
_SORT_COLUMNS = [*_POSITION_COLUMNS, "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    In roles and texts, backslashes, both markers and any ``reserved`` strings are escaped as a backslash and a digit.
    This prevents text from injecting a turn and is fully reversible.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing, *self.reserved)
        if len(markers) > 9 or not all(
            re.fullmatch(r"[^\\\n\d][^\\\n]*", marker) for marker in markers
        ):
            raise ValueError(
                "a template has up to nine markers, without backslash, line break or leading digit"
            )
        if any(
            self.closing.endswith(self.closing[:size])
            for size in range(1, len(self.closing))
        ):
            raise ValueError(
                "the closing marker must not end as it begins, or a text could complete it early"
            )

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._codes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._codes()):
            text = F.replace(text, escaped, raw)
        return text

    def header(self, role: Column) -> Column:
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit(f"{_ESCAPE}n"))
        return F.concat(F.lit(self.opening), escaped_role, F.lit("\n"))

    def footer(self) -> Column:
        return F.lit(f"{self.closing}\n")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

        def parse_turn(formatted_turn: Column) -> Column:
            lines = F.split(
                F.substr(formatted_turn, F.lit(len(self.opening) + 1)), "\n", 2
            )
            role = F.replace(lines[0], F.lit(f"{_ESCAPE}n"), F.lit("\n"))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(lines[1]).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, f"\\Q{self.closing}\\E\n"), ""),
            parse_turn,
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask spans, unescaped and concatenated without a separator."""

        def slice_spans(data: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substring(data, span.start + 1, span.stop - span.start),
            )

        return self.unescape(
            F.concat_ws(
                "",
                evaluate_once(formatted.cast("binary"), slice_spans).cast(
                    "array<string>"
                ),
            )
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        special_strings = (_ESCAPE, self.opening, self.closing, *self.reserved)
        return [
            (F.lit(raw), F.lit(f"{_ESCAPE}{digit}"))
            for digit, raw in enumerate(special_strings)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Aggregate turns into one row per conversation, with ``formatted`` and ``loss_spans``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Each span holds the ``start`` and ``stop`` UTF-8
    byte offsets of a text from ``trained_roles``. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Null roles and texts are treated as empty, duplicate rows are kept, and rows with a null ``conv_id`` form one
    conversation. Requires one shuffle. Use ``format_segments`` for conversations that may not fit in one row.
    """
    return _concat_turns(_normalize_turns(turns), ["conv_id"], template, trained_roles)


def format_segments(
    turns: DataFrame,
    segment_bytes: int,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Like ``format_conversations``, but emit size-bounded segments so that no task has to hold a whole conversation.

    Turns are never split. A turn's ``segment`` is its starting byte offset divided by ``segment_bytes``. Concatenating
    the segments in order gives the formatted conversation. Span offsets are relative to their segment.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be positive")
    keyed = _normalize_turns(turns).withColumn("conversation", F.struct("conv_id"))
    # Split on turn position only, to keep text out of the sample used to choose the range boundaries.
    sliced = SkewAwareWindow(["conversation"], _POSITION_COLUMNS).split(keyed)
    size = F.octet_length(template.header(F.col("role"))) + F.octet_length(
        template.escape(F.col("text"))
    )
    with_sizes = sliced.withColumn("size", size + F.octet_length(template.footer()))
    with_totals = SkewAwareWindow(["conversation"], _SORT_COLUMNS).with_totals(
        with_sizes, F.col("size")
    )
    segmented = with_totals.withColumn(
        "segment", F.expr(f"(running_total - size) div {segment_bytes:d}")
    )
    return _concat_turns(segmented, ["conv_id", "segment"], template, trained_roles)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    message_cols = [or_empty(name).alias(name) for name in ("role", "text")]
    return turns.select(
        "conv_id", F.isnull("turn").alias("unplaced"), "turn", *message_cols
    )


def _concat_turns(
    turns: DataFrame,
    keys: Sequence[str],
    template: ChatTemplate,
    trained_roles: Sequence[str],
) -> DataFrame:
    rendered = turns.withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    formatted_turn = F.concat("header", "body", template.footer())
    window = Window.partitionBy(*keys).orderBy(*_SORT_COLUMNS)
    turn_end = F.sum(F.octet_length(formatted_turn)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    stop = (turn_end - F.octet_length(template.footer())).cast("int")
    spans_df = rendered.withColumn(
        "span",
        F.struct((stop - F.octet_length("body")).alias("start"), stop.alias("stop")),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("span", formatted_turn.alias("whole")))
    )
    return spans_df.groupBy(*keys).agg(
        F.concat_ws("", sorted_turns.whole).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), F.col("span")))
        ).alias("loss_spans"),
    )
