"""Tests for toxicity classification and language ID, using synthetic insults and languages."""

import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import frame, append_parquet_file, load_table
from tests.llm import plain
from tests.llm.corpora import documents, generate_text
from tiltwise.llm import queries
from tiltwise.llm.corpus import read_corpus_table
from tiltwise.llm.language_id import LanguageIdentifier
from tiltwise.llm.sampling import draw_sample
from tiltwise.llm.toxicity import ToxicityModel
from tiltwise.session import create_small_dataframe


def overwrite_held_out_values(table, column: str, value):
    rows = table.to_pylist()
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1:
            row[column] = value
    return table.from_pylist(rows, table.schema)


def test_sample_respects_size_limits_and_keeps_all_minority_class_rows(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "lpad(id, 10, 'x') AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 20) AS label")
    for max_rows, max_bytes, expected_rows in ((100, 10**6, 100), (1000, 805, 80)):
        sample = frame(draw_sample(docs, labels, max_rows, max_bytes))
        assert (len(sample), sample.label.sum()) == (expected_rows, 20)


def test_toxicity_model_generalises_to_unseen_misspellings(spark):
    insults = ["blockhead", "nincompoop", "scoundrel"]
    texts = [
        f"{generate_text(i, 60)} {insults[i % 3] * (i < 60)} {generate_text(-i, 40)}"
        for i in range(300)
    ]
    docs = documents(spark, texts)
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id < 60) AS toxic")
    )
    test_words = ["BLOCKHEADS!!!", "ninc0mpoop", "scoundrell", "carpenter", ""]
    scores = model.score(
        documents(spark, [f"{generate_text(999, 30)} {word}" for word in test_words])
    )
    assert frame(scores, "doc_id").predicted.tolist() == [1, 1, 1, 0, 0]


def test_drop_toxic_uses_single_scan_without_shuffle(spark, small_dir, capsys):
    docs = read_corpus_table(spark, small_dir, "documents")
    model = queries.toxicity_model(spark, small_dir)
    filtered_df = model.drop_toxic(docs)
    scores = frame(model.score(docs))
    assert (
        set(scores.doc_id)
        > set(frame(filtered_df).doc_id)
        == set(scores.doc_id[scores.predicted == 0])
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = load_table(medium_dir, "labels")
    append_parquet_file(
        tmp_path, "labels", overwrite_held_out_values(labels, "toxic", 1)
    )
    append_parquet_file(tmp_path, "documents", load_table(medium_dir, "documents"))
    result = frame(queries.toxicity_scores(spark, str(tmp_path)))
    assert len(result) == 1000 and (result.predicted == (result.score >= 0.7)).all()
    positive_rates = (
        result[result.held_out].merge(frame(labels)).groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8


def test_language_id_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = load_table(medium_dir, "documents")
    append_parquet_file(
        tmp_path, "documents", overwrite_held_out_values(docs, "lang", "wrong")
    )
    result = frame(queries.document_languages(spark, str(tmp_path))).merge(frame(docs))
    assert len(result) == 1000 and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99
    assert result.rejected.mean() < 0.03


def test_language_id_handles_multiple_scripts_and_rejects_unknown_language(spark):
    syllable_sets = [
        "ka lo mi ren tu",
        "ка ло ми рен ту",
        "sch ung be ver ei",
        "zy qua wo xi fu",
    ]
    rows = [
        (i, generate_text(i, 100, syllable_sets[i % 3]), "bb" if i % 3 == 2 else "aa")
        for i in range(240)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    model = LanguageIdentifier.fit(docs)
    assert np.bincount(model.owners).min() > 1
    test_docs = documents(
        spark, [generate_text(1000, 130, syllables) for syllables in syllable_sets]
    )
    predictions = frame(model.identify(test_docs), "doc_id")
    assert (
        predictions.nearest_lang[:3].tolist() == ["aa", "aa", "bb"]
        and predictions.score[:3].min() > 0.9
    )
    assert predictions.rejected.tolist() == [False, False, False, True]


@pytest.mark.parametrize("long_classes", [(0, 1), (1,)])
def test_learns_classes_whose_texts_all_exceed_byte_budget(spark, long_classes):
    def make_text(seed: int, label: int, n_copies: int = 1) -> str:
        words = generate_text(
            seed, 400, ["ka lo mi ren tu", "sch ung be ver ei"][label]
        )
        return f"{words} {'blockhead ' * 4 * label}" * n_copies

    rows = [
        (i, make_text(i, i % 2, 450 if i % 2 in long_classes else 1), "ab"[i % 2])
        for i in range(8)
    ]
    assert all(len(row[1]) > 1 << 20 for row in rows if row[0] % 2 in long_classes)
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    test_docs = documents(spark, [make_text(99, 0), make_text(99, 1)])
    for fit_kwargs in ({}, {"max_bytes": 100_000}):
        languages = LanguageIdentifier.fit(docs, **fit_kwargs).identify(test_docs)
        assert frame(languages, "doc_id").nearest_lang.tolist() == ["a", "b"]
        scores = ToxicityModel.fit(docs, labels, **fit_kwargs).score(test_docs)
        assert frame(scores, "doc_id").predicted.tolist() == [0, 1]


def test_toxicity_score_is_softmax_of_mean_subword_embedding(spark, small_dir):
    model = queries.toxicity_model(spark, small_dir)
    embedding_lookup = dict(zip(model.subwords.tolist(), model.embeddings))
    result = frame(queries.toxicity_scores(spark, small_dir))
    for row in result.merge(frame(load_table(small_dir, "documents")))[
        :40
    ].itertuples():
        words = [
            f"<{word.strip(string.punctuation).lower()}>" for word in row.text.split()
        ]
        ngrams = (ngram for word in words for ngram in plain.ngrams(word, range(3, 7)))
        vectors = [
            embedding_lookup.get(plain.ngram_hash(map(ord, ngram)) >> 11, [0] * 16)
            for ngram in ngrams
        ]
        logits = np.mean(vectors, axis=0) @ model.weights + model.bias
        assert row.score == pytest.approx(
            np.exp(logits[1] - np.logaddexp(*logits)), abs=1e-5
        )


def test_language_id_selects_centroid_with_highest_cosine_similarity(spark, small_dir):
    def count_hashed_ngrams(text: str) -> Counter:
        ngrams = plain.ngrams(re.sub(r"[\W\d_]+", "\0", f" {text} ".lower()), (1, 2, 3))
        return Counter(
            plain.ngram_hash(ord(char) + 1 for char in ngram) >> 16 for ngram in ngrams
        )

    docs = read_corpus_table(spark, small_dir, "documents").where("length(text) < 1500")
    model = LanguageIdentifier.fit(docs)
    result = frame(model.identify(docs)).merge(frame(docs))
    term_freqs = [count_hashed_ngrams(text) for text in result.text]
    doc_freqs = Counter(bucket for tf in term_freqs for bucket in tf)
    for row, tf in zip(result.itertuples(), term_freqs):
        idf = 1 + np.log(
            (1 + len(term_freqs)) / (1 + np.array([doc_freqs[bucket] for bucket in tf]))
        )
        vector = np.sqrt([*tf.values()]) * idf
        similarities = vector @ model.centroids[[*tf]] / np.linalg.norm(vector)
        assert row.nearest_lang == model.languages[model.owners[similarities.argmax()]]
        assert row.score == pytest.approx(similarities.max(), abs=1e-5)


def test_language_id_breaks_ties_alphabetically(spark):
    rows = [(0, generate_text(1, 50), "zz"), (1, generate_text(1, 50), "aa")]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    assert set(frame(LanguageIdentifier.fit(docs).identify(docs)).nearest_lang) == {
        "aa"
    }
