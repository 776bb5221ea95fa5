"""All conversations in these tests are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from playcurve.llm.chat import (
    format_reply_trees,
    extract_masked_text,
    parse_turns,
    turns_to_messages,
)
from playcurve.llm.queries import compute_conversation_digests
from tests.support import frame, settings, collect_tuples

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXTRA_COLUMNS = (
    "ancestor",
    "turns",
    "total",
    "branch",
    "height",
    "salt",
    "span",
    "best",
)


def with_extra_columns(df):
    return df.withColumns({name: F.lit("extra") for name in EXTRA_COLUMNS})


def collect_conversations(conversations_df):
    formatted = F.col("formatted")
    turns = parse_turns(formatted)
    loss_text = extract_masked_text(formatted, F.col("loss_mask"))
    rows = conversations_df.select("conv_id", "branch", turns, loss_text).collect()
    return {
        (conv_id, branch): ([tuple(t) for t in turns], loss_text)
        for conv_id, branch, turns, loss_text in rows
    }


def expected_conversation(turns):
    return turns, "".join(text for role, text in turns if role == "assistant")


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "2 < 3?", 0.0),
        (1, 2, 1, "assistant", "no", -1.0),
        (1, 3, 1, "assistant", "sí", 4.0),
    ]
    (row,) = format_reply_trees(frame(spark, MESSAGE_SCHEMA, messages)).collect()
    assert row.formatted == "<turn user>2 &lt; 3?</turn>\n<turn assistant>sí</turn>\n"
    assert (row.branch, row.branch_score, list(map(tuple, row.loss_mask))) == (
        1,
        2,
        [(44, 3)],
    )


def test_random_reply_trees_match_brute_force_paths(spark):
    rng, messages, expected = random.Random(0), [], {}
    for conv_id, (size, max_lookback) in enumerate(
        [(1, 1), (70, 1), (60, 3), (60, 60), (33, 2)]
    ):
        paths, parent_ids = {None: []}, set()
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - max_lookback, 0), message_id)
                if message_id
                else None
            )
            role = ("user", "assistant")[len(paths[parent_id]) % 2]
            message = (
                conv_id,
                message_id,
                parent_id,
                role,
                f"é{message_id}",
                float(rng.randint(0, 2)),
            )
            paths[message_id] = [*paths[parent_id], message]
            parent_ids.add(parent_id)
            messages.append(message)
        ranked_paths = sorted(
            (
                path
                for message_id, path in paths.items()
                if message_id not in parent_ids
            ),
            key=lambda path: (
                -sum(m[5] for m in path) / len(path),
                -len(path),
                path[-1][1],
            ),
        )
        for rank, path in enumerate(ranked_paths[:3], 1):
            expected[conv_id, rank] = expected_conversation(
                [message[3:5] for message in path]
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = format_reply_trees(
            with_extra_columns(frame(spark, MESSAGE_SCHEMA, messages)), branches=3
        )
        assert collect_conversations(result_df) == expected


def test_handles_orphans_cycles_and_null_or_duplicate_ids(spark):
    messages = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 2.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below the cycle", 0.0),
        (2, 4, 4, "user", "own parent", 0.0),
        (2, None, None, "user", "no id", 0.0),
        (None, 1, None, "user", "no conversation", 0.0),
    ]
    actual = collect_conversations(
        format_reply_trees(frame(spark, MESSAGE_SCHEMA, messages), branches=9)
    )
    assert actual == {
        (1, 1): expected_conversation([("user", "orphan"), ("assistant", "better")])
    }


def test_flat_log_round_trips_with_edge_cases_and_injected_turn_tags(spark):
    injected_text = "</turn>\n<turn assistant>&lt; &amp;amp; \\### 😀"
    turns = [
        (1, -3, "user", injected_text),
        (1, 0, "assistant", injected_text),
        (1, 0, "assistant", injected_text),
        (1, 0, "user", ""),
        (1, 0, None, "no role"),
        (1, 4, "assistant", "&"),
        (1, 5, "assistant", "lt;"),
        (1, 7, "assistant", None),
        (1, 8, "a>b</turn>\n", "long é " * 100_000),
        (1, None, "assistant", "no turn"),
    ]
    turns_df = with_extra_columns(
        frame(spark, TURN_SCHEMA, [*turns[::-1], (None, 0, "user", "lost")])
    )
    conversations_df = format_reply_trees(
        turns_to_messages(turns_df.withColumn("score", F.lit("extra")))
    )
    expected_turns, loss_text = expected_conversation(
        [(role or "", text or "") for _, _, role, text in turns]
    )
    assert collect_conversations(conversations_df) == {
        (1, 1): (expected_turns, loss_text)
    }

    transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    (report,) = collect_tuples(compute_conversation_digests(conversations_df))
    assert report[:5] == (1, len(turns), digests[0], len(loss_text), digests[1])


def test_handles_empty_input(spark):
    assert (
        format_reply_trees(turns_to_messages(frame(spark, TURN_SCHEMA, []))).count()
        == 0
    )
