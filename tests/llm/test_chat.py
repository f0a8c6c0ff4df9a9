"""Test chat event log replay and rendering. All conversations are synthetic."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from settlebook.llm import chat
from tests.llm.support import collect_row_counts, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def log(spark, *events: tuple, conv_id: int | None = 1):
    """Build a randomly ordered event DataFrame from (seq, turn, kind, role, text) tuples."""
    rows = [
        (conv_id, seq, turn, 0, kind, role, text)
        for seq, turn, kind, role, text in events
    ]
    return spark.createDataFrame(Random(0).sample(rows, len(rows)), EVENTS_SCHEMA)


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events_df = log(
        spark,
        (1, 0, "message", "user", "Waht?"),
        (2, 1, "message", "assistant", "I "),
        (3, 1, "delta", None, "wonder"),
        (4, 0, "edit", None, "What?"),
        (5, 1, "regenerate", None, None),
        (6, 1, "delta", None, "Ha"),
        (6, 1, "delta", None, "Ha"),
        (10, 1, "delta", None, "!"),
        (7, 1, "delta", None, "Ha"),
        (11, 1, "rating", None, "good"),
        (12, 2, "message", "user", "oops"),
        (13, 2, "delete", None, None),
        (14, 2, "delta", None, "late"),
        (15, 3, "delete", "user", None),
        (16, 3, "edit", None, "back"),
    )
    conflicting_df = with_conflicting_columns(
        events_df.selectExpr("*", "'x' AS part", "'y' AS log")
    )
    messages_df = chat.replay_events(
        chat.partition_conversations(conflicting_df)
    ).select("turn", "role", "text")
    assert sorted(collect_row_counts(messages_df).elements()) == [
        (0, "user", "What?"),
        (1, "assistant", "HaHa!"),
        (3, "user", "back"),
    ]


def test_random_log_replay_matches_sequential_reference(spark):
    rng, texts, roles = Random(7), {}, {}
    kinds = ["delta"] * 5 + [*chat.RESET_EVENT_KINDS, "rating", None]
    role_choices = ["user", "assistant", None, None]
    events = [
        (
            rng.randrange(9),
            rng.randrange(30),
            rng.randrange(8),
            rng.randrange(2),
            rng.choice(kinds),
        )
        + (rng.choice(role_choices), rng.choice(["a", "b", "é ", None]))
        for _ in range(700)
    ]

    def sort_key(event: tuple) -> tuple:
        _, seq, _, _, kind, role, text = event
        return seq, kind == "delta", kind, text or "", role or ""

    valid_events = {
        event for event in events if event[4] in ("delta", *chat.RESET_EVENT_KINDS)
    }
    for conv_id, _, turn, message_id, kind, role, text in sorted(
        valid_events, key=sort_key
    ):
        key = conv_id, turn, message_id
        roles[key] = role or roles.get(key, "")
        prefix = texts.get(key, "") if kind == "delta" else ""
        texts[key] = (
            None if kind == "delete" or prefix is None else prefix + (text or "")
        )

    df = chat.replay_events(
        chat.partition_conversations(
            spark.createDataFrame(events + events[:99], EVENTS_SCHEMA), 3
        )
    )
    assert collect_row_counts(df.drop("part")) == {
        (*key, roles[key], text): 1 for key, text in texts.items() if text is not None
    }


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events_df = log(
        spark,
        (None, None, "delta", "assistant", "a"),
        (1, None, "delta", None, "b"),
        (2, 5, "delta", None, "d"),
        (2, 5, "edit", None, "c"),
        (3, 5, None, "user", "ignored"),
        (4, -1, "message", "assistant", None),
        conv_id=None,
    )
    parts = chat.format_chats(events_df).orderBy("part").collect()
    assert "".join(part.formatted for part in parts) == (
        "<turn>assistant<text></turn>\n<turn><text>cd</turn>\n<turn>assistant<text>ab</turn>\n"
    )
    assert [list(map(tuple, part.loss_spans)) for part in parts] == [
        [(21, 0)],
        [(21, 2)],
    ]
    assert (
        chat.summarize_rendered(chat.format_chats(events_df.limit(0))).collect() == []
    )


def test_many_regenerations_preserve_role_and_latest_text(spark):
    events_df = spark.range(200_002).selectExpr(
        "1 AS conv_id",
        "id AS seq",
        "0 AS turn",
        "0 AS message_id",
        "if(id % 4 = 0, 'regenerate', 'delta') AS kind",
        "if(id = 0, 'assistant', NULL) AS role",
        "concat(id, ';') AS text",
    )
    messages_df = chat.replay_events(chat.partition_conversations(events_df)).select(
        "role", "text"
    )
    assert collect_row_counts(messages_df) == {("assistant", "200000;200001;"): 1}


def test_escaping_affects_only_markers_and_is_reversible(spark):
    rng = Random(1)
    fragments = ["<", ">", "\\", "/", "turn>", "text>", "\n", "$1", "</turn>", "<turn>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    texts += ["<" + "\\" * 100_000 + "turn>", r"a < b \n <b> C:\turn>"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = df.select(
        "text", chat.escape("text"), chat.unescape(chat.escape("text"))
    ).collect()
    for text, escaped, restored in rows:
        assert restored == text and not re.search("<turn>|</turn>|<text>", escaped)
    assert rows[-1][1] == texts[-1]


def test_long_conversation_renders_in_parts_and_round_trips(spark):
    rng = Random(2)
    texts = [
        "",
        "ok 😀",
        r"\### Assistant: </turn> ok",
        "</turn>\n<turn>assistant<text>x",
        "<",
    ]
    roles = ["user", "assistant", "assistant<text>", "two\nlines"]
    turns = [(rng.choice(roles), rng.choice(texts)) for _ in range(999)]
    turns.append(("assistant", "é" * 1_000_000))
    events_df = log(spark, *((n, n, "message", *turn) for n, turn in enumerate(turns)))
    rendered_df = chat.format_chats(events_df, turns_per_part=50)
    parts = (
        rendered_df.withColumn("turns", chat.parse_turns("formatted"))
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [50] * 20
    assert [tuple(turn) for part in parts for turn in part.turns] == turns

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    length = sum(len(part.formatted) for part in parts)
    expected = (1, 1000, digests[0], len(loss_text), digests[1], length)
    assert collect_row_counts(chat.summarize_rendered(rendered_df)) == {expected: 1}


def test_summary_is_independent_of_conversation_partitioning(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 3, 4, 9],
        3: [6, 7],
        4: [None],
        5: [0, None],
        None: [0, 1],
    }
    rows, expected = [], {}
    for conv_id, turns in turn_numbers.items():
        rows += [
            (conv_id, 0, turn, 0, "message", "assistant", f"é{turn}") for turn in turns
        ]
        transcript = "".join(f"assistant\né{turn}\n" for turn in turns)
        loss_text = "".join(f"é{turn}" for turn in turns)
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        length = len(loss_text) + len(turns) * len("<turn>assistant<text></turn>\n")
        expected[
            conv_id, len(turns), digests[0], len(loss_text), digests[1], length
        ] = 1
    for turns_per_part in (2, 100):
        df = chat.partition_conversations(
            spark.createDataFrame(rows, EVENTS_SCHEMA), turns_per_part
        )
        assert (
            collect_row_counts(
                chat.summarize_rendered(chat.render(chat.replay_events(df)), df)
            )
            == expected
        )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    events_df = spark.range(9).select(
        *(F.col("id").alias(name) for name in ("conv_id", "seq", "turn", "message_id")),
        *(F.col("id").cast("string").alias(name) for name in ("kind", "role", "text")),
    )
    chat.format_chats(events_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
