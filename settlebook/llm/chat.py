r"""Chat formatting: replay event logs into final messages and render them with a loss mask.

Everything runs in Spark SQL, with no Python UDFs. Each turn is rendered as

    <turn>role<text>message text</turn>

followed by a newline. Any of the three markers inside a role or text is escaped by inserting a
backslash after its ``<``, even if it is already escaped: ``</turn>`` becomes ``<\/turn>``, which
in turn becomes ``<\\/turn>``. The escaping is reversible, leaves other text unchanged and prevents
message content from injecting a turn.

Conversations are split into parts of consecutive turn numbers, so that a conversation of any length
is distributed across tasks and rows of bounded size. Concatenating the parts in order gives the
full conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

# These event kinds discard a message's accumulated text, whereas a delta appends to it.
RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

TURNS_PER_PART = 128

_MESSAGE_KEYS = ("conv_id", "part", "turn", "message_id")
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_LAST_PART = (1 << 63) - 1


def escape(text: Column | str) -> Column:
    """Escape any turn markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column | str) -> Column:
    """Restore the original text from the output of ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def partition_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Add ``part`` and repartition by conv_id and part. Null turns go to the last part."""
    part = F.coalesce(F.expr(f"turn div {int(turns_per_part)}"), F.lit(_LAST_PART))
    return events.withColumn("part", part).repartition("conv_id", "part")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay the output of ``partition_conversations`` to get the final state of each message.

    Events have conv_id, seq, turn, message_id, kind, role and text; extra columns are ignored. The
    result has conv_id, part, turn, message_id, role and text.

    Messages are keyed by (conv_id, turn, message_id), and their events are applied in seq order.
    ``delta`` appends text, while ``message``, ``edit`` and ``regenerate`` replace it. ``delete``
    removes the message until one of those three follows. The latest non-null role is used.

    Events are deduplicated, and those with an unknown or null kind are ignored. A null seq sorts
    first. Ties on seq put deltas last and are then broken by kind and text. Null texts and roles
    become empty strings. A null conv_id, turn or message_id is treated as a regular key value.
    Superseded events are sorted but never collected into an array, so their number is not limited.
    """
    is_delta = F.col("kind") == "delta"
    event = F.struct("seq", is_delta.alias("is_delta"), "kind", "text", "role")
    latest_first = Window.partitionBy(*_MESSAGE_KEYS).orderBy(F.desc("event"))
    later_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    role = F.coalesce(
        F.first("event.role", ignorenulls=True).over(full_window), F.lit("")
    )
    later_resets = F.count_if(~F.col("event.is_delta")).over(later_window)
    return (
        events.where(is_delta | F.col("kind").isin(*RESET_EVENT_KINDS))
        .select(*_MESSAGE_KEYS, event.alias("event"))
        .withColumns({"role": role, "later_resets": later_resets})
        .where("later_resets = 0")
        .groupBy(*_MESSAGE_KEYS, "role")
        .agg(F.sort_array(F.collect_set("event")).alias("live"))
        .where("live[0].kind != 'delete'")
        .select(*_MESSAGE_KEYS, "role", F.array_join("live.text", "").alias("text"))
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the output of ``replay_events`` as conv_id, part, n_turns, formatted and loss_spans.

    Turns are ordered by turn and message_id, nulls last. ``loss_spans`` lists the spans of
    ``formatted`` to train on: the texts of ``trained_role``, excluding markers. Each span has a
    zero-based start and a length, both in characters.
    """
    sort_order = [F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")]
    part_window = Window.partitionBy("conv_id", "part").orderBy(*sort_order)
    end = F.sum(F.length("rendered")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = F.concat(F.lit(OPEN), escape("role"), F.lit(TEXT), "text", F.lit(CLOSE))
    start = F.col("end") - len(CLOSE) - F.col("length")
    span = F.when(
        F.col("role") == trained_role, F.struct(start.alias("start"), "length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"]
    return (
        messages.select("conv_id", "part", "turn", "message_id", "role", "text")
        .withColumn("text", escape("text"))
        .withColumns({"rendered": rendered, "length": F.length("text")})
        .withColumn("end", end.cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Convert an event log to training text in a single shuffle. An empty log returns no rows."""
    return render(replay_events(partition_conversations(events, turns_per_part)))


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text into an array of (role, text) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substr(F.substring_index(raw_turn, TEXT, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(raw_turn, TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def masked_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_text(span: Column) -> Column:
        return unescape(F.substring(formatted, span["start"] + 1, span["length"]))

    return F.transform(loss_spans, extract_text)


def summarize_rendered(
    rendered: DataFrame, parts: DataFrame | None = None
) -> DataFrame:
    """Compute per-conversation control totals and checksums from the output of ``render`` alone.

    The metrics are n_turns, turns_sha256 (over each turn's role and text, both newline-terminated),
    loss_chars and loss_sha256 (over the concatenated loss span texts), and formatted_chars.

    Single-part conversations are hashed in place. Only multi-part conversations are reassembled,
    and each must fit in one row because the hash needs its input as a single value. If ``rendered``
    is not materialized, pass the output of ``partition_conversations`` as ``parts`` to identify
    single-part conversations more cheaply.
    """
    single_part_convs = (
        (rendered if parts is None else parts)
        .groupBy("conv_id")
        .agg(
            F.min("part").alias("part"),
            (F.min("part") == F.max("part")).alias("is_whole"),
        )
        .where("is_whole")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join(masked_texts("formatted", "loss_spans"), "")
    single_part_digests = _digests(F.col("said"), F.col("loss"))
    part_texts = F.when(F.col("is_whole").isNull(), F.struct("part", "said", "loss"))
    summary = (
        rendered.join(single_part_convs, ["conv_id", "part"], "left")
        .withColumn("turns", parse_turns("formatted"))
        .withColumns({"said": F.array_join(lines, ""), "loss": loss_text})
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.max(F.when(F.col("is_whole"), single_part_digests)).alias("digests"),
            F.sort_array(F.collect_list(part_texts)).alias("pieces"),
        )
    )
    multi_part_digests = _digests(
        F.array_join("pieces.said", ""), F.array_join("pieces.loss", "")
    )
    return summary.withColumn(
        "digests", F.coalesce("digests", multi_part_digests)
    ).select(
        "conv_id",
        "n_turns",
        "digests.turns_sha256",
        "loss_chars",
        "digests.loss_sha256",
        "formatted_chars",
    )


def _digests(turns_text: Column, loss_text: Column) -> Column:
    return F.struct(
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )
