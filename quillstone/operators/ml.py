"""Classifier lifecycle on Spark ML: feature matrix, reproducible split, training,
accuracy, gates and scoring.

Models are ``PipelineModel``s whose first stage fills missing values (NULL or NaN) with
0 and whose second stage assembles the features in a fixed order, so a saved model
carries its feature order and its missing-value rule with it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstone.operators.drift import running_counts

FEATURES = ["basket_value", "visits_30d", "days_since_visit", "discount_share", "tenure_months"]


def filled(col: str) -> Column:
    """A feature as a double with NULL and NaN replaced by 0."""
    v = F.col(col).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def feature_matrix(df: DataFrame, features: list[str] = FEATURES, label: str = "label",
                   key: str = "row_id") -> DataFrame:
    """``(key, features array<double>, label)``: numeric features in order, gaps as 0."""
    return df.select(key, F.array(*[filled(f) for f in features]).alias("features"),
                     F.col(label).cast("int").alias("label"))


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no missing value (NULL or NaN) in ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=cols)


def require_label(df: DataFrame, label: str = "label", parity: bool = False,
                  order_by: str = "row_id") -> DataFrame:
    """The table with its label; a missing label is an error unless parity labelling is
    requested explicitly."""
    if label in df.columns:
        return df
    if not parity:
        raise ValueError(f"table has no {label!r} column; pass parity=True to label rows "
                         f"by position modulo 2")
    return parity_label(df, order_by, label)


def parity_label(df: DataFrame, order_by: str = "row_id", label: str = "label") -> DataFrame:
    """Label rows by their position (0-based, in ``order_by`` order) modulo 2.

    Positions come from distributed running counts, not a single-partition window."""
    ones = df.withColumns({"_one": F.lit(1), "_all": F.lit(0)})
    ranked = running_counts(ones, ["_all"], order_by, ["_one"])
    return ranked.withColumn(label, ((F.col("cum__one") - 1) % 2).cast("int")).select(*df.columns, label)


def split(df: DataFrame, key: str = "row_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: a seeded hash of the key, so the assignment depends only on key
    and seed — not on order, partitioning, features or label — and is stable across runs."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return df.withColumn("is_test", u < F.lit(test_size))


def about_rows(df: DataFrame, limit: int, key: str = "row_id", draw: int = 0) -> DataFrame:
    """``df``, or about ``limit`` of its rows where it has more; the same ones on every run.

    Each ``draw`` gives other rows."""
    total = df.count()
    if total <= limit:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit(draw), key), F.lit(1_000_000)) < 1_000_000 * limit / total)


def _prepare_stage(features: list[str]) -> SQLTransformer:
    cols = ", ".join(f"coalesce(nanvl(CAST(`{f}` AS DOUBLE), 0D), 0D) AS `_f_{f}`" for f in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_f_{f}" for f in features], outputCol="features_vec")


def logistic_pipeline(n_train: int, features: list[str] = FEATURES, label: str = "label",
                      max_iter: int = 500) -> Pipeline:
    """Multinomial logistic regression with an L2 penalty of inverse strength 1 on
    unscaled features: Spark's mean loss plus regParam/2·‖w‖² equals the summed loss plus
    ½‖w‖² scaled by 1/n when regParam = 1/n."""
    lr = LogisticRegression(featuresCol="features_vec", labelCol=label, family="multinomial",
                            maxIter=max_iter, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                            standardization=False, tol=1e-8)
    return Pipeline(stages=[_prepare_stage(features), _assembler(features), lr])


def forest_pipeline(features: list[str] = FEATURES, label: str = "label", trees: int = 100,
                    seed: int = 42, max_depth: int = 30) -> Pipeline:
    """Random forest: Gini impurity, √features tried per split, trees grown to the
    deepest depth Spark allows (30). Deep trees keep each row's node id cached on the
    executors (checkpointed every 10 levels) instead of shipping the trees every pass."""
    rf = RandomForestClassifier(featuresCol="features_vec", labelCol=label, numTrees=trees,
                                impurity="gini", featureSubsetStrategy="sqrt",
                                maxDepth=max_depth, seed=seed, minInstancesPerNode=1,
                                cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512)
    return Pipeline(stages=[_prepare_stage(features), _assembler(features), rf])


def grow_forest(train: DataFrame, n_train: int, save: Callable[[PipelineModel], None], trees: int = 100,
                seed: int = 42, max_rows: int = 500_000, max_nodes: int = 50_000) -> None:
    """Grow a forest part by part, so that the driver never holds more than one part of it.

    Fully grown trees have up to twice as many nodes as rows. A part has as many trees as fit into
    ``max_nodes``, at least one, judged by the size of the trees before; it is handed to ``save``
    and let go. Every part learns from about ``max_rows`` rows at most, each from its own draw."""
    grown, tree_nodes = 0, 2 * max(min(n_train, max_rows), 1)
    while grown < trees:
        size = min(trees - grown, max(1, max_nodes // tree_nodes))
        part = forest_pipeline(trees=size, seed=seed + grown).fit(about_rows(train, max_rows, draw=grown))
        tree_nodes = -(-part.stages[-1].totalNumNodes // size)
        save(part)
        del part
        grown += size


def add_votes(part: PipelineModel, df: DataFrame, votes: str = "_votes") -> DataFrame:
    """``df`` with the class votes of a forest's part added to those in ``votes``, if it has any."""
    given = vector_to_array("rawPrediction")
    if votes in df.columns:
        either = lambda a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
        given = F.zip_with(votes, given, either)
    return part.transform(df).select(*[c for c in df.columns if c != votes], given.alias(votes))


def spread(df: DataFrame) -> DataFrame:
    """Training input spread over at least the cluster's parallelism: model fitting runs
    one task per partition per pass, and a small table is often a single file."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    out = model.transform(df)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def argmax(scores: Column) -> Column:
    """Index of the highest score, ties to the lowest index."""
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n_rows, n_correct and accuracy (NULL for no rows)."""
    right = F.coalesce(F.col(prediction) == F.col(label), F.lit(False))
    agg = predictions.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(right).alias("n_correct"))
    return agg.withColumn("accuracy", F.when(F.col("n_rows") > 0,
                                             F.col("n_correct") / F.col("n_rows")))
