"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. All but the last preserve the columns of ``docs``,
regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from deedlens.llm import jobs
from deedlens.llm.decontamination import drop_contaminated
from deedlens.llm.mixing import plan_mixture
from deedlens.llm.simhash import drop_near_duplicates
from deedlens.llm.token_counts import token_count
from deedlens.llm.vocabulary import Vocabulary
from deedlens.scratch import stage
from deedlens.session import build_session
from deedlens.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if it has no training labels."""
    return jobs.train_quality_model(docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target mixture, keeping the same token budget."""
    tokens = token_count(Vocabulary(jobs.OUTPUT_VOCABULARY)) + 1
    return plan_mixture(docs, jobs.build_mixture_levels(), tokens).select(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and list the documents read back."""
    return jobs.export_and_verify(docs, work_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, staging each intermediate result as Parquet.

    Token files are written to ``work_dir``; if omitted, they are kept until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, sf_dir))
    return write_token_ids(spark, docs, sf_dir, work_dir)


def main() -> None:
    """Run the pipeline from the command line and show the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("work_dir", help="where to write the new folder token_ids")
    args = parser.parse_args()
    output_df = run(build_session("corpus pipeline"), args.data_dir, args.work_dir)
    output_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
