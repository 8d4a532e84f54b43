"""Batch jobs that run the corpus operators on a directory of Parquet tables, web archives or token files.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Jobs that train a
model hold out one fold of the documents, so their output also shows performance on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, crc32, expr, inline, min_by, struct

from offerrank.functions.values import or_zero
from offerrank.llm import warc
from offerrank.llm.decontamination import benchmark_matches
from offerrank.llm.language import LanguageModel
from offerrank.llm.licences import scan_licences
from offerrank.llm.lm_scoring import train_and_score
from offerrank.llm.mixing import cyclic_weights, plan_mix
from offerrank.llm.near_duplicates import near_duplicate_classes
from offerrank.llm.neighbours import nearest_neighbours
from offerrank.llm.rows import broadcast_or_shuffle_join
from offerrank.llm.token_counts import document_lengths, list_token_files
from offerrank.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from offerrank.sources.storage import resolve_output_root

SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that is true when `doc_id` hashes to `fold` out of `n_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample per document for a mix of 150% of the corpus, cycling source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares and their most restrictive category."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the location of the best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    best_match = min_by(
        struct("item_id", "first_word", "n_words", "similarity"),
        expr("(-similarity, item_id)"),
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("closest")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .withColumn("n_items", or_zero("n_items"))
        .select(
            "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self, for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = LanguageModel.train(docs.where(~held_out)).predict()
    return docs.select("doc_id", held_out.alias("held_out"), inline(array(prediction)))


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on 90% of the documents, save it, and return each document's log probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    scores = train_and_score(
        docs, ~held_out, f"{resolve_output_root(spark, output_dir)}/trigram_model"
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = ToxicityModel.train(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, make them splittable, then read each page via the index and summarise it.

    Archives left in `output_dir` by earlier runs are neither deleted nor read.
    """
    root = resolve_output_root(spark, output_dir)
    streams = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{root}/warc_streams"
    )
    archives = warc.normalise_archives(streams, f"{root}/warc")
    if corrupt_archive := archives.dropna(subset="error").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    index = broadcast_or_shuffle_join(
        warc.read_index(spark, f"{root}/warc"),
        archives.select("path"),
        "path",
        "left_semi",
    )
    return warc.summarise_payloads(warc.read_records(index))


def splittable_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each *.warc.gz file with one gzip member per record and an index, and return a per-file report."""
    archives = spark.read.load(
        data_dir, "binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path")
    return warc.normalise_archives(
        archives, f"{resolve_output_root(spark, output_dir)}/warc"
    )


def token_file_lengths(
    spark: SparkSession, data_dir: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Return the location and length of every document in a directory of flat *.bin token files."""
    return document_lengths(list_token_files(spark, data_dir), separator, dtype)
