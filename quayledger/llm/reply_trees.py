"""Build training conversations from reply trees.

Each message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` it replies to, a
``role``, a ``text`` and a ``score``. Every root-to-leaf path is a candidate conversation. Paths are resolved by
pointer jumping: each self-join doubles the ancestor distance, so depth ``n`` takes ``log n`` iterations. These
carry only ids and score sums, and only the selected paths are expanded and joined to their texts.

Each path produces one output row unless it is very long. Long paths are split into *parts*, which are formatted
in separate tasks and can be concatenated to reconstruct the conversation.

For linear conversations, a filter on the result's ``conv_id`` is pushed down to the texts before the shuffle, so
a large table can be written in batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnull,
    length,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
)

from quayledger.llm import chat_template
from quayledger.llm.spread import with_exclusive_prefix_sums
from quayledger.operators.frames import deduplicate_by_rank, union_all
from quayledger.operators.lineage import materialize_as_parquet

TURNS_PER_PART = 1_000


def format_trees(
    messages: DataFrame,
    branches: int | None = 1,
    train_on_closing: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``branches`` paths of each conversation, or all if None, with ``chat_template``.

    Paths are ranked by mean message score, then length, then smallest leaf id. Returns ``conv_id``, ``branch``
    (1-based), ``score``, the number of ``parts``, ``part`` (1-based), ``formatted`` and ``loss_spans``. Loss spans
    are the end-exclusive code point offsets of each assistant text within its part, and include the closing
    marker if ``train_on_closing`` is set.

    Null roles and texts default to empty strings, and null scores to 0. A message whose parent is missing is a
    root. Messages with a null id or a cycle in their ancestry are dropped. Rows are deduplicated on both ids,
    keeping the highest score. A null ``conv_id`` is treated as a regular conversation.
    """
    cleaned = messages.filter(col("message_id").isNotNull()).select(
        _node_key(col("message_id")).alias("node"),
        nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        _node_key(col("parent_id")).alias("parent"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    nodes = materialize_as_parquet(
        deduplicate_by_rank(cleaned, ["node"], ["score", "parent"])
    )
    texts = deduplicate_by_rank(cleaned, ["node"], ["score", "parent", "role", "text"])
    texts = texts.select("node", "node.conv_id", "role", "text")
    return _format_turns(
        _select_paths(nodes, branches).join(texts, "node"),
        train_on_closing,
        turns_per_part,
    )


def format_chains(
    turns: DataFrame,
    train_on_closing: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format linear conversations ``(conv_id, turn, role, text)`` in the same way as ``format_trees``.

    Each turn replies to the previous one. No rows are dropped: rows with the same turn go in the same part,
    ordered by role and text. Nulls sort last.
    """
    turn_key = struct("conv_id", isnull("turn").alias("missing"), "turn")
    texts = turns.select(turn_key.alias("place"), "conv_id", "role", "text")
    distinct_turns = (
        texts.select("place")
        .distinct()
        .select("place", "place.conv_id", lit(1).alias("turns"))
    )
    # Turns are numbered globally, so a first turn has no parent in its own conversation and becomes a root.
    turn_index = col("turns_before")
    node_cols = {
        "node": _node_key(turn_index),
        "parent": _node_key(turn_index - 1),
        "score": lit(0.0),
    }
    nodes = materialize_as_parquet(
        with_exclusive_prefix_sums(distinct_turns, [], ["place"], ["turns"])
        .withColumns(node_cols)
        .select("place", *node_cols)
    )
    path_nodes = _select_paths(nodes, 1).join(nodes.select("node", "place"), "node")
    return _format_turns(
        path_nodes.join(texts, "place"), train_on_closing, turns_per_part
    )


def _node_key(message_id: Column) -> Column:
    return struct("conv_id", message_id.alias("id"))


def _select_paths(nodes: DataFrame, branches: int | None) -> DataFrame:
    jump_tables = _build_jump_tables(nodes)
    return _expand_paths(_rank_leaves(nodes, jump_tables, branches), jump_tables)


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table ``k`` maps each message to its ancestor ``2**k`` steps ``above``.

    Each row also holds the jump's ``length`` and ``total`` score. If there is no such ancestor, ``above`` is null:
    the message's path is complete and it is omitted from later tables.
    """
    parents = nodes.selectExpr("node AS parent", "node AS above")
    ancestors = nodes.join(parents, "parent", "left").selectExpr(
        "node", "above", "1L AS length", "score AS total"
    )
    jump_tables = []
    while True:
        progress = Observation()
        jump_tables.append(
            materialize_as_parquet(
                ancestors.observe(
                    progress, count("*").alias("rows"), count("above").alias("open")
                )
            )
        )
        # In a tree, every iteration completes at least one path. If none completes, only cycles remain.
        if progress.get["open"] in (0, progress.get["rows"]):
            return jump_tables
        latest_jumps = union_all(
            [
                jump_tables[-1],
                *(table.filter("above IS NULL") for table in jump_tables[:-1]),
            ]
        )
        next_jumps = latest_jumps.toDF("above", "beyond", "more_length", "more_total")
        ancestors = (
            jump_tables[-1]
            .join(next_jumps, "above")
            .selectExpr(
                "node",
                "beyond AS above",
                "length + more_length AS length",
                "total + more_total AS total",
            )
        )


def _rank_leaves(
    nodes: DataFrame, jump_tables: list[DataFrame], branches: int | None
) -> DataFrame:
    """Return the top-ranked leaves of each conversation.

    Spark also applies the rank limit before the shuffle, so a large tree is not ranked in a single task.
    """
    complete_paths = (
        union_all(jump_tables)
        .filter("above IS NULL")
        .withColumn("score", col("total") / col("length"))
    )
    leaves = complete_paths.join(
        nodes.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("length"), "node"
    )
    ranked = leaves.withColumn("branch", row_number().over(rank_window))
    return ranked if branches is None else ranked.filter(col("branch") <= branches)


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one ``(path, score, node, position)`` row per node on its path.

    Applying the longest jumps first keeps all but the last joins small. The score is excluded from the ``path``
    key because Spark normalises floating-point keys, which triggers an extra shuffle.
    """
    path_expr = "struct(node.conv_id, branch, length) AS path"
    path_nodes = [
        materialize_as_parquet(
            leaves.selectExpr(path_expr, "score", "node", "length AS position")
        )
    ]
    for jump_table in reversed(jump_tables[:-1]):
        joined = union_all(path_nodes).join(
            jump_table.filter("above IS NOT NULL"), "node"
        )
        path_nodes.append(
            materialize_as_parquet(
                joined.selectExpr(
                    "path", "score", "above AS node", "position - length AS position"
                )
            )
        )
    return union_all(path_nodes)


def _format_turns(
    turns: DataFrame, train_on_closing: bool, turns_per_part: int
) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    with_parts = turns.withColumn("part", ceil(col("position") / turns_per_part))
    keys = ("conv_id", "path", "part")
    turn_window = Window.partitionBy(*keys).orderBy(
        "position", *map(asc_nulls_last, ("role", "text"))
    )
    # Render turns after repartitioning to avoid shuffling each text twice.
    rendered = with_parts.repartition(*keys).withColumn(
        "piece",
        concat(
            chat_template.opening_marker(role),
            chat_template.escape(text),
            chat_template.closing_marker(role),
        ),
    )
    prefix = when(col("part") == 1, chat_template.BEGIN).otherwise("")
    cumulative_length = F.sum(length("piece")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "end", (cumulative_length + length(prefix)).cast("int")
    )
    loss_start = (
        col("end") - length("piece") + length(chat_template.opening_marker(role))
    )
    loss_end = (
        col("end")
        if train_on_closing
        else col("end") - length(chat_template.closing_marker(role))
    )
    span = struct(loss_start.alias("start"), loss_end.alias("end"))
    ordered_turns = sort_array(collect_list(struct("end", "piece")))["piece"]
    num_parts = ceil(col("path.length") / turns_per_part).alias("parts")
    return (
        with_offsets.groupBy(*keys)
        .agg(
            F.max("score").alias("score"),
            concat(prefix, array_join(ordered_turns, "")).alias("formatted"),
            sort_array(collect_list(when(role == "assistant", span))).alias(
                "loss_spans"
            ),
        )
        .select(
            "conv_id",
            "path.branch",
            "score",
            num_parts,
            "part",
            "formatted",
            "loss_spans",
        )
    )
