"""Tests for the corpus jobs and pipeline on the shared test tables and on adversarial inputs."""

import hashlib
import random
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from deedlens.concurrency import run_in_parallel
from deedlens.llm import jobs, jobs_sql
from deedlens.llm.token_planes import read_token_planes
from deedlens.scratch import stage
from deedlens.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_dedup import brute_force_components, brute_force_pairs, simhash
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_personal_data import PII_PATTERNS, seeds
from tests.llm.test_tokens import library_encoder

ROW_WISE_JOBS = [
    jobs.export_token_ids,
    jobs.token_counts,
    jobs.benchmark_leaks,
    jobs.exact_duplicates,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.quality_scores,
    jobs.languages,
    jobs.personal_data,
]


@pytest.fixture(scope="module")
def given(spark, medium_dir):
    return lambda name: read_table(spark, medium_dir, name)


@pytest.fixture(scope="module")
def texts(given):
    return dict(given("documents").select("doc_id", "text").orderBy("doc_id").collect())


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_exported_token_checksums_match_reference_tokenizer(spark, medium_dir, texts):
    encode = library_encoder(jobs.OUTPUT_VOCABULARY)
    ids = [np.array([*encode(text), 1], "<u4") for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows(jobs.export_token_ids(spark, medium_dir), expected)


def test_token_counts_match_reference_tokenizer(spark, medium_dir, texts):
    sizes = map(len, map(library_encoder(jobs.COUNTING_VOCABULARY), texts.values()))
    expected = [
        (n, len(texts[n].encode()), size, size > 4096) for n, size in zip(texts, sizes)
    ]
    assert_rows(jobs.token_counts(spark, medium_dir), expected)


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    actual_df = jobs.exact_duplicates(spark, medium_dir)
    assert_matches_sql(actual_df, jobs_sql.EXACT_DUPLICATES_SQL, medium_dir)


def test_near_duplicates_match_brute_force(spark, medium_dir, texts):
    hashes = {doc_id: simhash(text) for doc_id, text in texts.items()}
    clusters = brute_force_components(
        hashes.values(), brute_force_pairs(list(hashes.values()), 2)
    )
    expected = [
        (
            doc_id,
            f"{value % 2**64:016x}",
            min(n for n in hashes if hashes[n] in clusters[value]),
        )
        for doc_id, value in hashes.items()
    ]
    assert_rows(jobs.near_duplicates(spark, medium_dir), expected)


def test_language_model_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir, texts
):
    scored = jobs.language_model_scores(spark, medium_dir).collect()
    training_rows = [row for row in texts.items() if assign_fold(row[0], 5) != 1]
    unigram_scores = reference_unigram_scores(texts.items(), training_rows)
    expected = [(n, assign_fold(n, 5) == 1, *rest) for n, *rest in unigram_scores]
    assert_rows([row[:-1] for row in scored], expected)
    assert (
        np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.95
    )


def test_quality_and_language_accuracy_on_held_out_documents(spark, medium_dir, given):
    quality_df = jobs.quality_scores(spark, medium_dir).where("held_out")
    quality_df = quality_df.join(given("labels"), "doc_id")
    assert (
        np.mean([row.predicted == row.quality for row in quality_df.collect()]) > 0.97
    )
    lang_df = (
        jobs.languages(spark, medium_dir)
        .join(given("documents"), "doc_id")
        .where("held_out")
    )
    assert np.mean([row.lang_pred == row.lang for row in lang_df.collect()]) > 0.98


def test_personal_data_counts_and_digest_match_seed_spans(spark, medium_dir, texts):
    def summarize(spans):
        joined = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            *(counts[kind] for kind in PII_PATTERNS),
            hashlib.sha256(joined.encode()).hexdigest(),
        )

    expected = [(doc_id, *summarize(seeds(text))) for doc_id, text in texts.items()]
    assert_rows(jobs.personal_data(spark, medium_dir).drop("spans"), expected)


def test_source_mixture_matches_domain_weights(spark, medium_dir):
    mixture_pdf = jobs.source_mixture(spark, medium_dir).toPandas()
    leaves = mixture_pdf.groupby(["domain", "lang", "source"])
    budgets = leaves.leaf_budget.first()
    assert leaves.used_tokens.sum().tolist() == budgets.tolist()
    assert (leaves.n_tokens.sum() - budgets).between(0, leaves.n_tokens.max() - 1).all()
    shares = budgets.groupby("domain").sum() / budgets.sum()
    assert shares.to_dict() == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=1e-4)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, medium_dir, given, texts
):
    docs, id_counts_by_stage = given("documents"), []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == given("documents").dtypes
        docs = stage(apply_stage(spark, docs, medium_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, written = id_counts_by_stage

    labels = given("labels").collect()
    assert np.mean([(row.doc_id in filtered) == row.quality for row in labels]) > 0.98
    hashes = {doc_id: simhash(texts[doc_id]) for doc_id in filtered}
    clusters = brute_force_components(
        hashes.values(), brute_force_pairs(list(hashes.values()), 2)
    )
    canonical_ids = {
        min(n for n in filtered if hashes[n] in cluster)
        for cluster in clusters.values()
    }
    assert deduplicated == Counter(canonical_ids)
    benchmark = given("benchmark").collect()
    assert decontaminated == Counter(
        n for n in deduplicated if not brute_force_matches(texts[n], benchmark)
    )
    assert len(texts) > len(filtered) > len(deduplicated) > len(decontaminated)
    assert (
        mixed.keys() < decontaminated.keys()
        and set(mixed.values()) == {1, 2}
        and written == mixed
    )


def make_adversarial_rows():
    rng = random.Random(11)
    rows = [row for row in make_edge_case_rows() if row[0] != 15] + [
        (15, generate_text(rng, 5000))
    ]
    rows += [(n, generate_text(rng, 40)) for n in range(100, 130)]
    return [
        (*row, rng.choice(["en", "zz", None]), rng.choice(["src1", "", None]))
        for row in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [make_adversarial_rows(), [(None,) * 4] * 2, []],
    ids=["odd", "null", "empty"],
)
def test_jobs_and_pipeline_handle_adversarial_inputs(spark, documents, tmp_path, rows):
    tables = {
        "documents": documents(
            rows, "doc_id bigint, text string, lang string, source string"
        ),
        "labels": documents(
            [(r[0], r[2] and 1) for r in rows], "doc_id bigint, quality int"
        ),
        "benchmark": documents(
            [row[:2] for row in rows[:5]], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def run_job(job, *args):
        return job(spark, str(tmp_path), *args).collect()

    written, mixed, *results = run_in_parallel(
        spark,
        partial(run_job, corpus_pipeline.run, f"{tmp_path}/out"),
        *(partial(run_job, job) for job in (jobs.source_mixture, *ROW_WISE_JOBS)),
    )
    for result in results:
        assert_rows([row[:1] for row in result], [row[:1] for row in rows])
    assert bool(mixed) == any(row[1] for row in rows) and bool(written) == bool(rows)
    assert read_token_planes(spark, f"{tmp_path}/out/token_ids").count() == len(written)
