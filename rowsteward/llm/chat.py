"""Build training text from chat logs by replaying events into final messages and rendering them.

A log has one row per event, with ``conv_id``, ``turn`` (the message's position in the
conversation), ``message_id``, ``seq`` (the event sequence number), ``kind``, ``role`` and ``text``.
The event kinds are:

- ``message`` creates a message with its role and initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the current response and restarts it;
- ``delete`` removes the message, unless a later ``message``, ``edit`` or ``regenerate``
  restores it.

Only built-in functions are used, and the log is shuffled once. Conversations are split into parts
of ``TURNS_PER_PART`` turns to limit task skew. All but the longest fit in a single part.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsteward.errors import RowstewardError
from rowsteward.llm.expressions import let, empty_if_null

TURNS_PER_PART = 4096
RESET_EVENTS = ("message", "edit", "regenerate", "delete")

_ESCAPE = "\\"
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Template:
    """Chat template. Each turn is ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, these delimiters and the ``reserved`` control strings of other templates
    are escaped by inserting a backslash after their first character. Backslashes are doubled.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise RowstewardError(
                "control strings need two characters, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            def split_part(text: Column, delimiter: str, part_number: int) -> Column:
                return F.split_part(text, F.lit(delimiter), F.lit(part_number))

            role = split_part(split_part(turn, self.text_start, 1), self.turn_start, 2)
            text = split_part(turn, self.text_start, 2)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, rf"\Q{self.turn_end}\E")
        return F.transform(F.array_remove(turns, ""), parse_turn)

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask, concatenated without separators."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: F.substr(data, span.byte_start + 1, span.byte_length).cast(
                    "string"
                ),
            )

        return self.unescape(
            F.array_join(let(formatted.cast("binary"), extract_spans), "")
        )


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Every row becomes a separate message, including duplicates.
    """
    return turns_df.select("conv_id", "turn", "role", "text").withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def replay_events(events_df: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``opened_seq``, ``role`` and ``text``.

    Events may arrive out of order, and redelivered events are deduplicated. A message takes the
    first non-null role among its events. Null texts and roles become empty strings, null turns and
    sequence numbers sort last, and null ids are grouped like any other key. Within one sequence
    number, resets sort before deltas, with text as the final tiebreaker. Other event kinds and
    extra columns are ignored.
    """
    turn, seq = (
        F.coalesce(F.col(name).cast("bigint"), F.lit(_MAX_LONG))
        for name in ("turn", "seq")
    )
    message_key = ["conv_id", "part", "turn", "message_id"]
    message_window = Window.partitionBy(*message_key)
    event = F.struct("seq", (F.col("kind") == "delta").alias("appends"), "kind", "text")
    last_reset = F.max(F.when(~F.col("event.appends"), F.col("event"))).over(
        message_window
    )
    is_live = F.col("reset").isNull() | (F.col("event") >= F.col("reset"))
    return (
        events_df.filter(F.col("kind").isin("delta", *RESET_EVENTS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumns({"turn": turn, "seq": seq, "text": empty_if_null("text")})
        .withColumn("part", F.expr(f"turn div {part_turns:d}"))
        .select(*message_key, "seq", "role", event.alias("event"))
        .repartition("conv_id", "part")
        .withColumn("reset", last_reset)
        .groupBy(*message_key)
        .agg(
            F.min("seq").alias("opened_seq"),
            F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias(
                "opener"
            ),
            F.sort_array(F.collect_set(F.when(is_live, F.col("event")))).alias("live"),
        )
        .filter(F.col("live")[0]["kind"] != "delete")
        .withColumns(
            {
                "role": empty_if_null("opener.role"),
                "text": F.array_join("live.text", ""),
            }
        )
        .select("conv_id", "part", "turn", "opened_seq", "role", "text")
    )


def render(
    messages_df: DataFrame,
    template: Template = Template(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Concatenating a conversation's parts in order gives its full text. Each message whose role is in
    ``loss_roles`` gets a zero-based span over its escaped text, in both code points (``start``,
    ``length``) and UTF-8 bytes (``byte_start``, ``byte_length``). Messages within a turn are
    ordered by ``opened_seq``, then by role and text.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "opened_seq", "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span_fields = []
    for prefix, len_fn in (("", F.length), ("byte_", F.octet_length)):
        body_end = F.sum(len_fn("rendered")).over(running_window) - len_fn(
            F.lit(template.turn_end)
        )
        span_fields.append(
            (body_end - len_fn("body")).cast("int").alias(f"{prefix}start")
        )
        span_fields.append(len_fn("body").alias(f"{prefix}length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "rendered")))
    return (
        messages_df.withColumn("body", template.escape(F.col("text")))
        .withColumn("rendered", F.concat(header, "body", F.lit(template.turn_end)))
        .withColumn("place", F.row_number().over(window))
        .withColumn(
            "span", F.when(F.col("role").isin(*loss_roles), F.struct(*span_fields))
        )
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def format_chats(
    events_df: DataFrame,
    template: Template = Template(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Run :func:`replay_events`, then :func:`render`. Conversations with no messages are omitted."""
    return render(replay_events(events_df, part_turns), template)
