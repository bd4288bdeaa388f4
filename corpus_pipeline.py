"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontamination, jobs, mixing, near_duplicates
from courtside.llm.documents import read_table
from courtside.session import build_session
from courtside.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    quality_score = jobs.learned_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score >= jobs.MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with ``benchmark``."""
    contamination_df = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated_documents(docs, contamination_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, using each document at most twice."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read back each entry's position, length and checksum."""
    return jobs.export_tokens(docs, output)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result.

    Token files are written to ``tokens`` under ``output``, which defaults to a new subdirectory of
    the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_tokens(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder in which to create tokens")
    args = parser.parse_args()
    entries_df = run_pipeline(build_session(), args.source, args.output)
    doc_count, token_count = entries_df.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{doc_count} documents, {token_count} tokens in {args.output}/tokens")


if __name__ == "__main__":
    main()
