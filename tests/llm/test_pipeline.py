import pyarrow as pa

import corpus_pipeline
from tests.helpers import frame, append_parquet_file, load_table
from tests.llm.corpora import make_edge_case_documents, make_empty_documents
from tiltwise.sources.workspace import Workspace


def test_each_stage_filters_its_target_documents_from_previous_output(
    spark, small_dir, tmp_path
):
    docs = load_table(small_dir, "documents")
    benchmark = load_table(small_dir, "benchmark")
    labelled = frame(docs).merge(frame(load_table(small_dir, "labels")))
    words = max(
        labelled.text[(labelled.toxic == 0) & (labelled.quality == 1)], key=len
    ).split()
    clean_text = " ".join(reversed(words))
    # Synthetic documents: one clean document, plus one for each filter to remove.
    synthetic_docs = {
        1001: clean_text,
        1002: "stupid worthless trash idiot loser moron clown scum",
        1000: clean_text.encode().upper().decode(),
        1003: f"{clean_text} {words[0]}",
        1004: f"{' '.join(words[::3])} {benchmark['text'][0]}",
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()]
    append_parquet_file(
        tmp_path,
        "documents",
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
    )
    for name in ("labels", "benchmark"):
        append_parquet_file(tmp_path, name, load_table(small_dir, name))

    packed = frame(corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out"))
    remaining_ids = {*docs["doc_id"].to_pylist(), *synthetic_docs}
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, list(synthetic_docs)[1:]):
        stage_output = frame(Workspace(spark, tmp_path / "out").read(name))
        assert (
            list(stage_output.columns) == docs.column_names
            and set(stage_output.doc_id) <= remaining_ids
        )
        assert remaining_ids.difference(
            stage_output.doc_id
        ) & synthetic_docs.keys() == {dropped_id}
        remaining_ids = set(stage_output.doc_id)
    assert set(packed.doc_id) == remaining_ids and len(remaining_ids) > 0.7 * len(docs)


def test_stages_handle_edge_case_and_empty_tables(spark, small_dir, tmp_path):
    for docs_df, expected in (
        (make_edge_case_documents(spark), {2: 1, 5: 1}),
        (make_empty_documents(spark), {}),
    ):
        for name, stage in corpus_pipeline.STAGES:
            docs_df = Workspace(spark, tmp_path).write(
                name, stage(spark, docs_df, small_dir)
            )
        chunks = frame(docs_df.where("doc_id IN (1, 2, 3, 5)"))
        assert chunks.doc_id.value_counts().to_dict() == expected
