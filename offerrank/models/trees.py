"""Random forest training and shared tree model utilities. Models expect a `features` vector and a 0/1 `label`."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from offerrank.concurrency import parallel_map
from offerrank.models.forest_growth import grow_forest
from offerrank.models.forest_scores import forest_probability
from offerrank.operators.numbering import number_rows
from offerrank.operators.skew import spread
from offerrank.operators.training import balanced_weight
from offerrank.sources.storage import (
    cached,
    materialize,
    new_scratch_dir,
    scratch_scope,
)

_MERGE_COST_IN_ROWS = 1_000
_MAX_PARTITION_ROWS = 500_000
# Below this subsampling rate, it is faster to fit each tree separately.
_JOINT_FIT_MIN_FRACTION = 0.02
# Up to this many fits all run concurrently. Larger forests are trained inside tasks if rows x features fits in a task.
_SEPARATE_FIT_MIN_TREES = 8
_MAX_TASK_CELLS = 20_000_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees grow until their leaves are pure, up to MLlib's maximum depth.

    Tree size scales with the training data, so row counts are capped. All trees bootstrap from the same
    pool, in which any class larger than `max_class_rows` is downsampled to that size using the seed.
    Each tree samples as many rows as the pool holds, up to `rows_per_tree`.
    """

    trees: int = 240
    max_depth: int = 30
    max_class_rows: int = 1_000_000
    rows_per_tree: int = 5_000
    seed: int = 0


def with_dense_features(df: DataFrame) -> DataFrame:
    """Convert `features` to a dense vector. Trees read one feature at a time, which needs a search if it is sparse."""
    return df.withColumn("features", array_to_vector(vector_to_array("features")))


def score(model: PipelineModel, df: DataFrame, name: str = "score") -> DataFrame:
    """Append the predicted purchase probability as column `name`."""
    *encoding, classifier = model.stages
    encoded = PipelineModel(encoding).transform(df)
    if isinstance(classifier, RandomForestClassificationModel):
        return encoded.select(
            *df.columns, forest_probability(df.sparkSession, classifier).alias(name)
        )
    scored = classifier.transform(with_dense_features(encoded))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias(name))


def choose_partition_count(row_count: int) -> int:
    """Return a partition count that keeps partitions in memory and balances row processing against merging statistics.

    The core count is deliberately ignored, because seeded estimators sample per partition.
    """
    return max(
        1,
        math.isqrt(row_count // _MERGE_COST_IN_ROWS),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )


def repartition_for_training(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition evenly and sort by `keys`, since seeded estimators need a fixed row order to be reproducible."""
    return df.repartition(
        choose_partition_count(row_count), *keys
    ).sortWithinPartitions(*keys)


def fit_forest(
    df: DataFrame,
    keys: Sequence[str],
    encoding: PipelineModel,
    counts: tuple[int, int],
    settings: ForestSettings,
) -> RandomForestClassificationModel:
    """Fit a random forest with balanced class weights, given the unique row `keys` and per-class `counts`."""
    capped_counts = tuple(min(count, settings.max_class_rows) for count in counts)
    sample_hash = pmod(
        xxhash64(lit(settings.seed), *keys),
        when(col("label") == 1, counts[1]).otherwise(counts[0]),
    )
    # Multiples of 2^-20 sum exactly in any order, so ties between splits are broken deterministically.
    weight = ceil(balanced_weight("label", capped_counts) * 2**20) / 2**20
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        subsamplingRate=min(1.0, settings.rows_per_tree / sum(capped_counts)),
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=settings.seed,
        # Cache each row's node IDs to avoid sending the partial forest to every task at every level.
        cacheNodeIds=True,
        checkpointInterval=2,
    )

    def encode(subset: DataFrame, *extra_cols: str) -> DataFrame:
        label = col("label").alias("label", metadata=_BINARY_LABEL_METADATA)
        return encoding.transform(subset).select(
            "features", label, weight.alias("weight"), *extra_cols
        )

    with scratch_scope(df.sparkSession):
        downsampled = df.where(sample_hash < settings.max_class_rows)
        pool = materialize(
            downsampled.withColumn("_row", monotonically_increasing_id())
        )
        if forest.getSubsamplingRate() < _JOINT_FIT_MIN_FRACTION:
            samples = encode(_bootstrap(pool, keys, settings), "tree", "draw")
            example = encode(pool.limit(1))
            cells_per_tree = settings.rows_per_tree * example.first().features.size
            if (
                settings.trees > _SEPARATE_FIT_MIN_TREES
                and cells_per_tree <= _MAX_TASK_CELLS
            ):
                return grow_forest(forest, samples, example)
            return _fit_tree_by_tree(forest, samples)
        with cached(
            encode(repartition_for_training(pool, sum(capped_counts), keys))
        ) as examples:
            return forest.fit(examples)


def _bootstrap(
    pool: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Sample `pool` uniformly with replacement, returning one row per `tree` and `draw`.

    Only the keys are sorted and numbered. The many remaining columns are joined back on `_row` afterwards.
    """
    draws = pool.sparkSession.range(settings.trees * settings.rows_per_tree).select(
        col("id").alias("draw"),
        (col("id") % settings.trees).alias("tree"),
        (pmod(xxhash64(lit(settings.seed), "id"), lit(pool.count())) + 1).alias(
            "place"
        ),
    )
    sampled_keys = number_rows(pool.select(*keys, "_row"), keys, "place").join(
        draws.hint("merge"), "place"
    )
    return spread(
        pool.join(sampled_keys.select("_row", "tree", "draw").hint("merge"), "_row"),
        "tree",
    )


def _fit_tree_by_tree(
    forest: RandomForestClassifier, samples: DataFrame
) -> RandomForestClassificationModel:
    """Fit each tree on its own bootstrap sample and merge the trees into one forest.

    A joint fit passes every row through every tree at every level, including trees that did not sample it.
    """
    spark = samples.sparkSession
    schema = samples.drop("tree").schema
    scratch_dir = new_scratch_dir(spark)
    samples.write.parquet(scratch_dir, partitionBy="tree")

    def fit_tree(tree_id: int) -> RandomForestClassificationModel:
        estimator = RandomForestClassifier(
            numTrees=1,
            bootstrap=False,
            maxDepth=forest.getMaxDepth(),
            featureSubsetStrategy=forest.getFeatureSubsetStrategy(),
            weightCol=forest.getWeightCol(),
            seed=forest.getSeed() + tree_id,
        )
        tree_sample = spark.read.schema(schema).parquet(f"{scratch_dir}/tree={tree_id}")
        return estimator.fit(tree_sample.coalesce(1).sortWithinPartitions("draw"))

    return _merge_forests(
        parallel_map(spark, fit_tree, range(forest.getNumTrees())), forest
    )


def _merge_forests(
    tree_models: Sequence[RandomForestClassificationModel],
    forest: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Merge single-tree forests into one model with the params of `forest`, using MLlib's JVM-only constructor."""
    gateway = SparkSession.active().sparkContext._gateway
    package = gateway.jvm.org.apache.spark.ml.classification
    trees = gateway.new_array(package.DecisionTreeClassificationModel, len(tree_models))
    trees[:] = [tree_model._java_obj.trees()[0] for tree_model in tree_models]
    java_model = package.RandomForestClassificationModel(
        forest.uid, trees, tree_models[0].numFeatures, 2
    )
    model = forest._copyValues(RandomForestClassificationModel(java_model))
    model._transfer_params_to_java()
    return model
