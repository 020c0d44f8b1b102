"""Tests for reply tree and chat template formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import col, concat, lit

from quayledger.llm import chat_template, queries, reply_trees
from tests.llm.corpus import make_df, prose, sha256, read_table_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def create_messages_df(spark, rows):
    id_types = {"conv_id": "int64", "message_id": "int64", "parent_id": "int64"}
    return make_df(
        spark, rows, **id_types, role="string", text="string", score="double"
    )


def turns(spark, rows):
    return make_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def reference_report(rows: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))
    report = []
    for conv_id, conv_turns in conversations.items():
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = {
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in conv_turns)
            ),
            "loss_sha256": sha256(loss_text),
        }
        report.append(
            {
                "conv_id": conv_id,
                "n_turns": len(conv_turns),
                "loss_chars": len(loss_text),
                **digests,
            }
        )
    return report


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "system", "Be brief", None),
        (1, 2, 1, "user", "a[0] </s>?", 0.0),
        (1, 3, 2, "assistant", "poor", 1.0),
        (1, 4, 2, "assistant", "é<\\s>", 5.0),
        (1, 4, 2, "assistant", "an earlier draft", 2.0),
        (1, 5, 4, "tool", None, 1.0),
    ]
    text = "<s>[SYS]Be brief[/SYS][INST]a[0] <\\/s>?[/INST][REPLY]é<\\\\s></s>[ROLE]tool[TEXT][/ROLE]"
    loss_span = {"start": text.index("é"), "end": text.index("[ROLE]")}
    formatted_df = reply_trees.format_trees(
        create_messages_df(spark, rows), train_on_closing=True
    )
    assert collect_sorted_tuples(formatted_df) == [(1, 1, 1.5, 1, 1, text, [loss_span])]


def test_ranks_all_paths_in_random_reply_trees(spark):
    rng, rows, expected = random.Random(5), [], []
    for conv_id in [None, *range(12)]:
        parents = {
            node: rng.choice([node - 1] * 6 + [rng.randrange(-1, node)])
            for node in range(40)
        }
        scores = {node: rng.randrange(3) for node in parents}
        rows += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        # A cycle with an attached leaf, a self-loop, and a message with a null ID.
        invalid_edges = [(50, 51), (51, 50), (52, 51), (53, 53), (None, 39)]
        rows += [
            (conv_id, node, parent, "user", "lost", 9) for node, parent in invalid_edges
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] in parents:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths, 1):
            text = "<s>" + "".join(f"[INST]{node}[/INST]" for node in path)
            expected.append({"conv_id": conv_id, "branch": branch, "formatted": text})
    formatted_df = reply_trees.format_trees(
        create_messages_df(spark, rows), branches=None
    )
    assert_same_rows(formatted_df.select("conv_id", "branch", "formatted"), expected)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(2)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"<[\\\\\n$",
        "s>",
        "/s>",
        "INST]",
        "TEXT]",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(9))),) for _ in range(2_000)
    ]
    escaped_col = chat_template.escape(col("text"))
    result_df = make_df(spark, texts, text="string").select(
        "text", escaped_col.alias("safe"), chat_template.unescape(escaped_col)
    )
    for text, escaped, unescaped in collect_sorted_tuples(result_df):
        assert unescaped == text
        assert not any(control in escaped for control in chat_template.CONTROL_STRINGS)


def test_turns_round_trip_with_arbitrary_roles_and_text(spark):
    rng = random.Random(3)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *"<[\\\né\U0001f600",
        "s>",
        "INST]",
        "TEXT]",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([*chat_template.MARKERS, generate_text(), generate_text()]),
            generate_text(),
        )
        for _ in range(2_000)
    ]
    rows.append(("user", "[a<" * 100_000))
    role = col("role")
    formatted_turn = concat(
        chat_template.opening_marker(role),
        chat_template.escape(col("text")),
        chat_template.closing_marker(role),
    )
    parsed = chat_template.parse(
        concat(lit(chat_template.BEGIN), formatted_turn, formatted_turn)
    )
    for row in (
        make_df(spark, rows, role="string", text="string")
        .select("role", "text", parsed.alias("turns"))
        .collect()
    ):
        assert row.turns == [(row.role, row.text)] * 2


def test_sample_and_edge_case_conversations_round_trip_through_files(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += [
        (-1, 0, "user", "</s>[INST] ok [/INST]["),
        (-1, 1, "assistant", "[REPLY]<\\/s>\n<"),
    ]
    rows += [(-2, 0, "assistant", None), *[(-3, 1, "assistant", "twice")] * 2]
    rows += [(-3, None, "user", "last"), (-3, 4, None, ""), (-3, 4, "[TEXT]", "b")]
    rows += [
        (None, 0, "assistant", prose(1, 50_000)),
        *((-4, 3 * turn, "assistant", f"{turn}") for turn in range(70)),
    ]
    assert_same_rows(
        queries.round_trip_conversations(turns(spark, rows)).drop("formatted_chars"),
        reference_report(rows),
    )


def test_splits_long_conversation_into_parts_without_data_loss(spark, tmp_path):
    long_conversation = [
        (None, turn**3, ("user", "assistant")[turn % 2], f"é{turn}")
        for turn in range(-3, 11)
    ]
    rows = [
        *long_conversation,
        (1, 0, "user", "short"),
        *((2, turn // 2, "assistant", "</s>") for turn in range(10)),
    ]
    report = collect_rows(
        queries.round_trip_conversations(
            turns(spark, rows), str(tmp_path), turns_per_part=4
        )
    )
    lengths = {row["conv_id"]: row.pop("formatted_chars") for row in report}
    assert {row["conv_id"]: row for row in report} == {
        row["conv_id"]: row for row in reference_report(rows)
    }

    stored_df = spark.read.parquet(str(tmp_path / "conversations")).filter(
        "conv_id IS NULL"
    )
    parts = collect_sorted_tuples(stored_df, "part", "parts", "formatted")
    expected_text = "<s>" + "".join(
        text.join(chat_template.MARKERS[role]) for _, _, role, text in long_conversation
    )
    assert [part[:2] for part in parts] == [(1, 4), (2, 4), (3, 4), (4, 4)]
    assert ("".join(part[2] for part in parts), lengths[None]) == (
        expected_text,
        len(expected_text),
    )


def test_aggregates_formatted_turns_in_one_shuffle(spark):
    plan = (
        reply_trees.format_chains(turns(spark, [(1, 0, "user", "hello")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        sum(
            "Exchange" in line and "part#" in line
            for line in plan.toString().splitlines()
        )
        == 1
    )


def test_empty_table(spark):
    assert collect_rows(queries.round_trip_conversations(turns(spark, []))) == []


def test_writes_conversations_on_cluster_without_output_config(cluster):
    rows = [
        (conv_id, 0, "assistant", f"reply {conv_id}") for conv_id in (None, *range(30))
    ]
    assert_same_rows(
        queries.round_trip_conversations(turns(cluster, rows)).drop("formatted_chars"),
        reference_report(rows),
    )


def test_conv_id_filter_is_pushed_down_to_text_scan(spark, tmp_path):
    turns(spark, [(1, 0, "user", "hello"), (7, 0, "user", "again")]).write.parquet(
        str(tmp_path / "turns")
    )
    filtered_df = reply_trees.format_chains(
        spark.read.parquet(str(tmp_path / "turns"))
    ).filter("conv_id = 7")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "text#" in line
    )
    assert "EqualTo(conv_id,7)" in scan
    assert collect_sorted_tuples(filtered_df, "conv_id", "formatted") == [
        (7, "<s>[INST]again[/INST]")
    ]
