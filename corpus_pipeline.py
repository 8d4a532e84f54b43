"""Build a training mix from raw documents in five stages, writing each stage's output as Parquet.

Each stage takes a Spark session, the input documents and the directory containing the other tables.
All stages except the last only filter rows, so they preserve the schema. Empty input yields empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from offerrank.llm.decontamination import drop_contaminated
from offerrank.llm.jobs import SOURCE_WEIGHT_CYCLE, read_table
from offerrank.llm.language import LanguageModel, filter_by_language
from offerrank.llm.mixing import cyclic_weights, mix_documents
from offerrank.llm.near_duplicates import drop_near_duplicates
from offerrank.llm.runtime import tidy_scratch
from offerrank.llm.toxicity import ToxicityModel, drop_toxic
from offerrank.session import build_session
from offerrank.sources.files import HadoopFileSystem
from offerrank.sources.storage import resolve_output_root, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. No-op unless both classes have examples."""
    return drop_toxic(
        docs, ToxicityModel.train(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not predominantly in one of the corpus languages.

    If no document has a language label, there is no training data and the input is returned unchanged.
    """
    model = LanguageModel.train(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and very short texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per copy with its `copy_no`."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix.

    Each stage writes to its own subdirectory of `output_dir`. Rerunning with the same directory
    resumes an interrupted run after the last completed stage.
    """
    output_root = resolve_output_root(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and HadoopFileSystem(spark).exists(
            f"{output_root}/{name}/_SUCCESS"
        )
        if not resuming:
            with tidy_scratch(spark):
                store(stage(spark, docs, sf_dir), f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the stages' results")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
