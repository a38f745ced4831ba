"""Test the built-in queries and pipeline on a sample corpus with synthetic and edge-case rows."""

import os
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import queries
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_TEXTS, generate_text, tokens
from tests.support import assert_same_table, collect_by_key

CLEAN, COPY, NEAR_COPY, LEAK, INSULTING = range(5000, 5005)


@pytest.fixture(scope="module")
def corpus_dir(samples, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = samples / "sf0.01"
    for name in ("labels", "benchmark", "embeddings", "conversations"):
        (output_dir / f"{name}.parquet").symlink_to(sample_dir / f"{name}.parquet")
    benchmark_text = pq.read_table(sample_dir / "benchmark.parquet")["text"][0].as_py()
    # These documents, including the insults, are synthetic test data.
    synthetic_docs = {
        CLEAN: generate_text(1, 900),
        COPY: generate_text(1, 900),
        NEAR_COPY: generate_text(1, 900) + " more",
        LEAK: f"{generate_text(2, 200)} {benchmark_text.upper().replace(' ', ' an edit ', 1)} {generate_text(3, 50)}",
        INSULTING: f"{generate_text(4, 60)} you stupid, worthless idiot",
    }
    extra_docs = [*synthetic_docs.items(), *enumerate(EDGE_CASE_TEXTS, 6000)]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, "extra")
    rows = [
        {"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in extra_docs
    ]
    tables = [
        pq.read_table(sample_dir / "documents.parquet"),
        pa.Table.from_pylist(rows),
    ]
    documents = pa.concat_tables(tables, promote_options="default")
    pq.write_table(documents, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(corpus_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        corpus.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def held_out(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def expected_tokens(rows):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    offset = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)


def test_detects_license_notices(spark, corpus_dir, texts):
    actual = collect_by_key(
        queries.document_licenses(spark, corpus_dir).select("doc_id", "licenses")
    )
    notice = "Released under the MIT License."
    expected = {doc_id: notice in text.splitlines() for doc_id, text in texts.items()}
    assert any(expected.values())
    assert {
        doc_id: "MIT" in licenses for doc_id, licenses in actual.items()
    } == expected


def test_source_mix_meets_targets(spark, corpus_dir, corpus):
    mix_df = queries.source_mix(spark, corpus_dir)
    expected = corpus.sql(queries.SOURCE_TARGETS_SQL).to_arrow_table()
    assert_same_table(mix_df.select(*expected.column_names).toArrow(), expected)
    for _, target, taken in mix_df.groupBy("source", "target").sum("taken").collect():
        assert taken == pytest.approx(target, rel=0.01)


def test_embedding_neighbour_counts_match_brute_force(spark, corpus_dir, corpus):
    expected = corpus.sql("""
        SELECT a.vec_id, count(*) - 1 FROM embeddings AS a, embeddings AS b
        WHERE list_cosine_similarity(a.embedding, b.embedding) >= 0.9 GROUP BY ALL""")
    actual = queries.embedding_duplicates(spark, corpus_dir).select("vec_id", "n_links")
    assert collect_by_key(actual) == dict(expected.fetchall())


def test_token_files_round_trip(spark, corpus_dir, texts):
    actual = sorted(map(tuple, queries.token_ids(spark, corpus_dir).collect()))
    assert actual == list(expected_tokens(texts.items()))


def test_groups_exact_and_near_duplicates(spark, corpus_dir, texts):
    actual = collect_by_key(queries.text_duplicates(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    assert [actual[doc_id][1] for doc_id in (COPY, NEAR_COPY, LEAK)] == [
        CLEAN,
        CLEAN,
        LEAK,
    ]
    assert actual[6001] == ("0" * 16, 6000)
    assert all(
        fingerprint == f"{int(fingerprint, 16):016x}"
        for fingerprint, _ in actual.values()
    )


def test_flags_exactly_the_contaminated_documents(spark, corpus_dir, corpus, texts):
    benchmark_items = [
        text.upper() for (text,) in corpus.sql("SELECT text FROM benchmark").fetchall()
    ]
    expected = {
        doc_id: any(item in text.upper() for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated")
    assert collect_by_key(actual) == expected | {LEAK: True}


def test_language_detection_is_accurate_on_held_out_documents(
    spark, corpus_dir, corpus, texts
):
    labels = dict(
        corpus.sql("SELECT doc_id, lang FROM documents WHERE lang NOT NULL").fetchall()
    )
    actual = collect_by_key(queries.document_languages(spark, corpus_dir))
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: held_out(doc_id, 1, 3) for doc_id in texts
    }
    is_correct = [
        actual[doc_id][1] == lang
        for doc_id, lang in labels.items()
        if held_out(doc_id, 1, 3)
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_renders_every_turn_of_distinct_conversations(spark, corpus_dir, corpus):
    expected = corpus.sql(
        "SELECT conv_id, count(*) FROM conversations GROUP BY ALL"
    ).fetchall()
    actual = queries.chat_transcripts(spark, corpus_dir).collect()
    assert {row.conv_id: row.text.count("<|im_start|>") for row in actual} == dict(
        expected
    )


def test_unigram_baseline_is_exact_and_model_outperforms_it(
    spark, corpus_dir, corpus, texts
):
    held_out_ids = [doc_id for doc_id in texts if held_out(doc_id, 0, 10)]
    corpus.register("held_out", pa.table({"doc_id": held_out_ids}))
    expected = corpus.sql(queries.WORD_COUNT_LIKELIHOODS_SQL).to_arrow_table()
    actual = queries.document_likelihoods(spark, corpus_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    held_out_scores = actual.filter(actual["held_out"]).to_pydict()
    assert sorted(held_out_scores["doc_id"]) == sorted(held_out_ids)
    assert sum(held_out_scores["base_score"]) < sum(held_out_scores["score"]) < 0


def test_toxicity_classifier_meets_minimum_f1_on_held_out_documents(
    spark, corpus_dir, corpus, texts
):
    labels = dict(corpus.sql("SELECT doc_id, toxic FROM labels").fetchall())
    actual = collect_by_key(queries.document_toxicity(spark, corpus_dir))
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: held_out(doc_id, 0, 5) for doc_id in texts
    }
    confusion_matrix = Counter(
        (toxic, actual[doc_id][2])
        for doc_id, toxic in labels.items()
        if held_out(doc_id, 0, 5)
    )
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_pipeline_applies_every_stage(spark, corpus_dir, texts, monkeypatch):
    stage_inputs = {}
    columns = queries.load_table(spark, corpus_dir, "documents").columns

    def spy_on_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.columns == columns
            stage_inputs[name] = Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, sf_dir)

        return name, run_stage

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = sorted(map(tuple, corpus_pipeline.run(spark, corpus_dir).collect()))

    raw, non_toxic, deduplicated, decontaminated, mixed = stage_inputs.values()
    synthetic_ids = {CLEAN, COPY, NEAR_COPY, LEAK, INSULTING}
    assert raw.keys() == texts.keys()
    assert synthetic_ids & set(raw - non_toxic) == {INSULTING}
    assert synthetic_ids & set(non_toxic - deduplicated) == {COPY, NEAR_COPY}
    assert synthetic_ids & set(deduplicated - decontaminated) == {LEAK}
    assert len(decontaminated) > 0.7 * len(texts)
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    word_counts = [
        sum(len(tokens(texts[doc_id])) for doc_id in ids.elements())
        for ids in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.005)
    assert output_rows == list(
        expected_tokens((doc_id, texts[doc_id]) for doc_id in mixed.elements())
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
