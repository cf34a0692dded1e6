from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)


def run_pipeline(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(table(spark, docs)),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    clean = [
        (n, generate_text(n, 100 + n % 50), "north", "ab"[n % 2])
        for n in range(100, 200)
    ]
    low_quality = [
        (n, generate_text(n).upper().replace(" ", "!! "), "north", "a")
        for n in range(200, 240)
    ]
    near_duplicates = [
        (n + 200, f"{text} again", lang, "a") for n, text, lang, _ in clean[:10]
    ]
    contaminated = [
        (n, f"{generate_text(n)} {benchmark_text}", "north", "a")
        for n in range(400, 405)
    ]
    edge_cases = [
        (n, text, lang, source and "a")
        for n, text, lang, source in EDGE_CASE_ROWS
        if n != 4
    ]
    labels = [(n, int(n < 200)) for n in range(140, 230)]
    output = run_pipeline(
        spark,
        tmp_path,
        clean + low_quality + near_duplicates + contaminated + edge_cases,
        labels,
        [(0, benchmark_text)],
    )

    source_a_counts = Counter(row.doc_id for row in output if row.source == "a")
    assert source_a_counts == dict.fromkeys([None, 5, *range(100, 200, 2)], 2)
    # Source b exceeds its target by 95 words, so one of its two shortest documents is dropped.
    source_b_ids = sorted(row.doc_id for row in output if row.source == "b")
    assert source_b_ids in [
        [n for n in range(101, 200, 2) if n != dropped_id] for dropped_id in (101, 151)
    ]
    expected_slots = [
        (shard, slot) for slot in range(len(output)) for shard in range(24)
    ][: len(output)]
    assert sorted((row.shard, row.slot) for row in output) == sorted(expected_slots)
    assert {row.score for row in output} == {"mine"}


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [], []) == []
