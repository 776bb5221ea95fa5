"""Format reply trees as training conversations with a loss mask, using native Spark expressions.

A *message* has a ``conv_id``, a ``message_id`` within it, the ``parent_id`` that it replies to, a
``role``, a ``text`` and a ``score``. A *branch* is a path from a root to a leaf. Each turn of a
branch is serialized as ``<turn ROLE>TEXT</turn>`` followed by a newline. Angle brackets in roles
and texts are escaped to prevent injection of turn delimiters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcurve.llm.corpus import MaterializeFn, let, get_partition_count, steps
from playcurve.operators.balance import lookup_join
from playcurve.sources.workspace import materialize

OPEN = "<turn "
END_OF_ROLE = ">"
CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MESSAGE_KEY = ["conv_id", "message_id"]


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _repartition_by_conversation(df: DataFrame) -> DataFrame:
    return df.repartition(get_partition_count(df.sparkSession), "conv_id")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` to messages.

    Each row's parent is the previous row by ``turn``, ignoring gaps. Tied rows, including
    duplicates, are kept and ordered by role and text; nulls sort last. Other columns are ignored.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    message_id = F.row_number().over(window).alias("message_id")
    numbered = _repartition_by_conversation(turns).select(
        "conv_id", message_id, "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def _with_content(messages: DataFrame) -> DataFrame:
    """Drop rows with null keys and build a ``content`` struct, filling nulls except the parent."""
    fields = "nvl(double(score), 0D) score, nvl(role, '') role, nvl(text, '') text, parent_id"
    return messages.dropna(subset=_MESSAGE_KEY).selectExpr(
        *_MESSAGE_KEY, f"struct({fields}) AS content"
    )


def _attach_messages_to_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Attach the message role and text to each row of ``paths``.

    Uses an aggregation instead of a join because it can reuse partitioning on a subset of its
    keys, so texts already partitioned by conversation for threading are not shuffled again.
    """
    positions = paths.selectExpr(
        *_MESSAGE_KEY, "struct(branch, branch_score, height) AS place"
    )
    return (
        messages.unionByName(
            _repartition_by_conversation(positions), allowMissingColumns=True
        )
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max("content").alias("content"), F.collect_list("place").alias("places"))
        .filter("content IS NOT NULL")
        .select("conv_id", F.inline("places"), "content.role", "content.text")
    )


def _aggregate_ancestors(
    messages: DataFrame, save: MaterializeFn
) -> tuple[DataFrame, list[DataFrame]]:
    """Sum ``turns`` and ``total`` score from each message up to its root using pointer doubling.

    Also returns jump tables, where table k maps messages to their ``ancestor`` 2**k levels up.
    Each self-join doubles that distance for messages that have not reached a root. If an iteration
    resolves no messages, all remaining ones have a cycle in their ancestry.
    """
    init_cols = ("parent_id AS ancestor", "1L AS turns", "score AS total")
    state = save(messages.selectExpr(*_MESSAGE_KEY, *init_cols))
    resolved = []
    jumps = []
    pending_count = None
    while True:
        resolved.append(state.filter("ancestor IS NULL"))
        pending = state.filter("ancestor IS NOT NULL")
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return reduce(DataFrame.union, resolved), jumps
        jumps.append(pending.select(*_MESSAGE_KEY, "ancestor"))
        ancestors = reduce(DataFrame.union, resolved, pending).select(
            "conv_id",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "turns", "total").alias("up"),
        )
        joined = lookup_join(
            pending, ancestors, ["conv_id", "ancestor"], "message_id", "left"
        )
        sums = (
            "turns + zeroifnull(up.turns) AS turns",
            "total + zeroifnull(up.total) AS total",
        )
        state = save(joined.selectExpr(*_MESSAGE_KEY, "up.ancestor", *sums))


def _select_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return the messages on each top-ranked ``branch``, with their ``height`` above the leaf."""
    with steps(messages.sparkSession) as save:
        leaves, jumps = _aggregate_ancestors(messages, save)
        if jumps:
            parents = (
                jumps[0].select("conv_id", "ancestor").distinct().toDF(*_MESSAGE_KEY)
            )
            leaves = leaves.join(parents, _MESSAGE_KEY, "anti")
        sort_keys = (F.desc("branch_score"), F.desc("turns"), "message_id")
        rank_window = Window.partitionBy("conv_id").orderBy(*sort_keys)
        paths = (
            leaves.withColumn("branch_score", F.col("total") / F.col("turns"))
            .withColumn("branch", F.row_number().over(rank_window))
            .filter(F.col("branch") <= branches)
            .selectExpr(*_MESSAGE_KEY, "branch", "branch_score", "0L AS height")
        )
        for level, jump in reversed(list(enumerate(jumps))):
            stack_expr = (
                f"stack(2, message_id, height, ancestor, height + {1 << level})"
            )
            paths = paths.join(jump, _MESSAGE_KEY, "left").selectExpr(
                "conv_id",
                "branch",
                "branch_score",
                f"{stack_expr} AS (message_id, height)",
            )
            paths = paths.filter("message_id IS NOT NULL")
        return materialize(paths)


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Serialize the top ``branches`` branches of each conversation, one ``formatted`` string each.

    Branches are ranked by ``branch_score`` (mean message score), with ties broken by longer
    branch, then smaller leaf id. ``loss_mask`` lists the ``start`` and ``length``, in UTF-8 bytes,
    of each ``trained_role`` text. Trees can be any size, and the number of joins is logarithmic in
    their depth. Each branch becomes a single value, so it must fit in a task's memory.

    Null roles and texts default to empty strings, and null scores to 0. A message with a null or
    missing parent is a root. Messages with a null ``conv_id`` or ``message_id``, or no path to a
    root, are dropped. Duplicate keys are resolved by keeping the maximum by score, role and text.
    Texts are never truncated. Empty input produces no rows. Other columns are ignored.
    """
    messages = _with_content(messages)
    deduplicated = messages.groupBy(*_MESSAGE_KEY).agg(
        F.max("content").alias("content")
    )
    paths = _select_best_paths(
        deduplicated.select(*_MESSAGE_KEY, "content.*"), branches
    )
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(END_OF_ROLE))
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(F.desc("height"))
    end = F.sum(F.octet_length("turn")).over(turn_window) - len(CLOSE)
    length = F.octet_length("text")
    span = F.struct((end - length).cast("int").alias("start"), length.alias("length"))
    return (
        _attach_messages_to_paths(messages, paths)
        .withColumn("text", escape(F.col("text")))
        .withColumn("turn", F.concat(header, "text", F.lit(CLOSE)))
        .withColumn("span", F.when(F.col("role") == trained_role, span))
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("height", "turn", "span")), False
            ).alias("turns")
        )
        .select(
            "conv_id",
            "branch",
            "branch_score",
            F.array_join("turns.turn", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, END_OF_ROLE, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(turn, END_OF_ROLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Concatenate the spans covered by the loss mask in order and unescape the result."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: F.substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return unescape(F.array_join(let(formatted.cast("binary"), extract_spans), ""))
