"""Integration tests for the corpus pipeline, using a synthetic corpus."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from galewatch.llm import fertility, jaccard_join, packing, text_cnn, web_archives
from tests.llm.corpus import documents, generate_text
from tests.llm.test_toxicity import make_toxic_text, labels


def write_input_tables(spark, folder, corpus_df, label_rows):
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")


def test_each_stage_filters_only_its_target_documents(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(150)} | {
        150: generate_text(150, 30_000)
    }
    low_quality = {200: None, 201: "", 202: "too short", 203: "again and " * 60}
    toxic = {n: make_toxic_text(n, 120) for n in range(300, 360)}
    duplicates = {400: clean[1], 401: clean[2] + " extra"}
    rows = [
        *(clean | low_quality | toxic | duplicates).items(),
        (3, clean[3]),
        (None, generate_text(999, 120)),
    ]
    doc_ids, texts = map(list, zip(*rows))
    label_rows = [(n, int(n in toxic)) for n in [*clean, *toxic]]
    stage_df = corpus_df = documents(spark, texts, doc_ids)
    write_input_tables(spark, tmp_path, corpus_df, label_rows)

    expected_ids_by_stage = [
        [3, *clean, *toxic, *duplicates],
        [3, *clean, *duplicates],
        [*clean],
    ]
    for (name, run_stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        run_stage(spark, stage_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.columns == corpus_df.columns
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(expected_ids)
    pieces = corpus_pipeline.STAGES[-1][1](spark, stage_df, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == sorted(clean)


@pytest.mark.parametrize(
    ("bound", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_exclusion_join_shuffles_only_above_broadcast_limit(
    spark, no_broadcasts, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(corpus_pipeline, "MAX_BROADCAST_IDS", bound)
    corpus_df = documents(spark, list("abcd"))
    filtered_df = corpus_pipeline._exclude_documents(
        corpus_df, corpus_df.where("doc_id < 2")
    )
    filtered_df.explain()
    assert f"{join} [doc_id" in capsys.readouterr().out
    assert filtered_df.columns == corpus_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == ["c", "d"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_executor_code_unpickles_without_package_installed():
    tasks = [
        packing._pack_partition,
        fertility._build_metrics_fn,
        jaccard_join._compare_tiles,
    ]
    tasks += [text_cnn.TextCnn, web_archives._compute_splits]
    script = "import pickle, sys; sys.modules['galewatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tasks), check=True
    )
