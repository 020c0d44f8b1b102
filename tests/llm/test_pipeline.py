from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose
from tests.llm.test_decontamination import benchmark
from tests.llm.test_mixing import reference_targets, count_tokens
from tests.llm.test_token_files import reference_token_stream
from tests.llm.test_toxicity import labels, rude
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def write_input_tables(spark, data_dir, doc_rows, labels_df, benchmark_df) -> str:
    for name, df in (
        ("documents", documents(spark, doc_rows)),
        ("labels", labels_df),
        ("benchmark", benchmark_df),
    ):
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(i, prose(i, 120), "small" if i % 9 == 0 else "large") for i in range(150)]
    clean += [
        (doc_id, text, None)
        for doc_id, text in dict.fromkeys(EDGE_CASE_DOCUMENTS)
        if doc_id not in (902, 903)
    ]
    toxic = [(i, rude(i, 120), "large") for i in range(200, 260)]
    duplicates = [(300, clean[1][1].upper(), "small"), clean[2], (902, "", None)]
    contaminated = [(400, f"{prose(400, 50)} {prose(999, 12)}", "small")]
    labels_df = labels(
        spark, [(row[0], int(row in toxic)) for row in clean[:100] + toxic[:40]]
    )
    data_dir = write_input_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels_df,
        benchmark(spark, [(1, prose(999, 30))]),
    )

    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], data_dir).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    for output, expected in zip(
        outputs[1:4],
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert_same_rows(output, documents(spark, expected))

    mixed_rows = collect_rows(outputs[4])
    for source, target in reference_targets(clean).items():
        assert (
            abs(
                sum(
                    count_tokens(row["text"])
                    for row in mixed_rows
                    if row["source"] == source
                )
                - target
            )
            <= 0.5
        )
    token_stream = reference_token_stream(
        [(row["doc_id"], row["text"]) for row in mixed_rows]
    )
    assert collect_sorted_tuples(outputs[5], "start", "ids_crc32") == [
        (row["start"], row["ids_crc32"]) for row in token_stream
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark, tmp_path, [], labels(spark, []), benchmark(spark, [])
        ),
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_packs_tokens_on_cluster_without_output_config(cluster, tmp_path):
    rows = [(1, prose(1, 20)), (1, prose(1, 20)), (2, prose(2, 20))]
    packed_df = corpus_pipeline.pack_tokens(
        cluster, documents(cluster, rows), str(tmp_path)
    )
    assert collect_sorted_tuples(packed_df, "start", "ids_crc32") == [
        (row["start"], row["ids_crc32"]) for row in reference_token_stream(rows)
    ]
