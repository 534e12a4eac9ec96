"""Jobs that run the operators with production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). Jobs that train a model hold out one fold of the documents, selected
by a checksum of the ID, so they can be evaluated on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlens.llm.decontamination import flag_contaminated
from deedlens.llm.exact_dedup import duplicate_groups
from deedlens.llm.language_id import identify_languages
from deedlens.llm.language_model import score_documents
from deedlens.llm.mixing import MixtureLevel, map_column_values, plan_mixture
from deedlens.llm.personal_data import SEED_FORMATS, find_personal_data
from deedlens.llm.quality import QualityModel, fit_quality_model
from deedlens.llm.simhash import near_duplicate_groups
from deedlens.llm.token_counts import count_tokens, token_count
from deedlens.llm.token_planes import read_token_planes, write_token_planes
from deedlens.llm.vocabulary import Vocabulary
from deedlens.scratch import resolve_job_dir, stage
from deedlens.sources.tables import read_table

# Tokenizer files, relative to TOKENIZER_DIR.
OUTPUT_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1

# Target mixture. Unlisted sources default to web; sources within a language are equally weighted.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.3, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.02

# Holdout folds, as (number of folds, held-out fold index).
LANGUAGE_MODEL_FOLD = (5, 1)
QUALITY_FOLD = (4, 2)
LANGUAGE_ID_FOLD = (3, 1)


def export_token_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the corpus as token IDs and return per-document metadata read from the output."""
    return export_and_verify(_read_documents(spark, data_dir), work_dir)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the context length."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), Vocabulary(COUNTING_VOCABULARY)
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and maximum containment."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0) AS containment",
        "array_join(CAST(matches.item_id AS ARRAY<STRING>), ',') AS items",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that match after whitespace normalization and flag one per group to keep."""
    groups_df = duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch sampled for the target mixture.

    Within each leaf of the mixture, ``used_tokens`` sums exactly to the leaf's token budget.
    """
    n_tokens = token_count(Vocabulary(COUNTING_VOCABULARY)).alias("n_tokens")
    counts_df = stage(
        _read_documents(spark, data_dir).select("doc_id", "lang", "source", n_tokens)
    )
    sampled_df = plan_mixture(
        counts_df, build_mixture_levels(), F.col("n_tokens")
    ).select(counts_df, details=True)
    token_exprs = [
        "n_tokens",
        "coalesce(cut_at, n_tokens) AS used_tokens",
        "leaf_budget",
    ]
    return sampled_df.selectExpr(
        "doc_id", "domain", "lang", "source", "epoch", *token_exprs
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent language model and a unigram baseline."""
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    return _with_holdout_flag(
        score_documents(_read_documents(spark, data_dir), ~held_out), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the ID of the first document in its group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on the labelled documents."""
    docs = _read_documents(spark, data_dir)
    scored_df = (
        train_quality_model(docs, data_dir)
        .score(docs)
        .select("doc_id", "score", "predicted")
    )
    return _with_holdout_flag(scored_df, in_fold(*QUALITY_FOLD))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its words."""
    held_out = in_fold(*LANGUAGE_ID_FOLD)
    predictions_df = identify_languages(
        _read_documents(spark, data_dir), F.when(~held_out, F.col("lang"))
    )
    return _with_holdout_flag(predictions_df, held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count standard-format PII matches per document and list all detected spans."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_df = find_personal_data(_read_documents(spark, data_dir)).documents
    count_exprs = [
        f"bigint(size(filter(seeds, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in SEED_FORMATS
    ]
    return pii_df.withColumn(
        "seeds", F.expr("filter(spans, s -> s.is_seed)")
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('seeds')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def export_and_verify(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Write token IDs, then read back each document's offset, token count and checksum."""
    output_dir = resolve_job_dir(docs.sparkSession, work_dir, "token_ids")
    write_token_planes(docs, output_dir, Vocabulary(OUTPUT_VOCABULARY), END_ID)
    return read_token_planes(docs.sparkSession, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on labelled documents, excluding the holdout fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~in_fold(*QUALITY_FOLD)))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the target mixture hierarchy: domain, then language, then source."""
    source_to_domain = {
        source: name for name, sources in DOMAIN_SOURCES.items() for source in sources
    }
    domain = map_column_values("source", source_to_domain, "web")
    return [
        MixtureLevel(
            "domain", map_column_values("domain", DOMAIN_WEIGHTS, 0.0), domain
        ),
        MixtureLevel(
            "lang", map_column_values("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
        ),
        MixtureLevel("source"),
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _with_holdout_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.columns[1:])
