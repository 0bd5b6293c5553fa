"""Random forest risk model, bundled with the settings and vocabulary needed to score new data."""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import flag
from riskframe.models.encoding import DEFAULT_MAX_INDICATORS, Vocabulary
from riskframe.models.groves import (
    FEATURES,
    Forest,
    dense_features,
    subforest_sizes,
    num_training_tasks,
)
from riskframe.models.histograms import (
    Binning,
    bin_edges,
    num_histogram_tasks,
    grow_trees,
)
from riskframe.operators.grouping import hash_sample
from riskframe.session import run_concurrently
from riskframe.sources.files import Location
from riskframe.sources.literals import literal_table
from riskframe.sources.schemas import DOUBLE, INT, TEXT, schema

SCORE_COLUMNS = {"risk_pct": DOUBLE, "nonrisk_pct": DOUBLE, "prediction": INT}
IMPORTANCES = schema(importance_rank=INT, feature=TEXT, importance=DOUBLE)

# Above this row count, histogram training is worth its task startup overhead.
MLLIB_MAX_ROWS = 50_000
# Histogram size doubles with each level. Deeper trees use MLlib, which processes a deep level in
# several passes.
_HISTOGRAM_MAX_DEPTH = 10
# MLlib samples 10,000 rows per subforest to compute its bin edges.
_BINNING_SAMPLE_ROWS = 40_000


@dataclass(frozen=True)
class ModelSpec:
    """Label, feature columns and hyperparameters of a forest. ``key`` identifies a row.

    Training uses all rows unless ``max_fit_rows`` is set, in which case about that many are sampled
    by a hash of the key. The vocabulary, counts and scores always cover every row.
    """

    key: tuple[str, ...]
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    trees: int = 300
    min_leaf_rows: int = 5
    max_depth: int = 8
    seed: int = 7
    max_fit_rows: int | None = None
    max_indicators: int = DEFAULT_MAX_INDICATORS

    def fit_rows(self, row_count: int) -> int:
        """Return the approximate training sample size for an input of ``row_count`` rows."""
        return (
            row_count
            if self.max_fit_rows is None
            else min(row_count, self.max_fit_rows)
        )


def read_spec(spark: SparkSession, model_path: str) -> ModelSpec:
    """Read the spec of a saved model."""
    settings = json.loads(Location(spark, f"{model_path}/spec.json").read_text())
    return ModelSpec(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
    )


def with_feature_vector(
    rows: DataFrame, spec: ModelSpec, vocabulary: Vocabulary
) -> DataFrame:
    """Add a ``features`` vector of the numeric columns followed by the one-hot indicators.

    Feature names are stored in the column metadata.
    """
    input_cols = [*spec.numeric, *vocabulary.indicators]
    assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
    return assembler.transform(vocabulary.with_indicators(rows)).select(
        *rows.columns, FEATURES
    )


def feature_names(df: DataFrame) -> list[str]:
    """Return the ordered feature names from the ``features`` metadata, which Parquet preserves."""
    attrs_by_type = df.schema[FEATURES].metadata["ml_attr"]["attrs"]
    indexed_names = sorted(
        (attr["idx"], attr["name"])
        for attrs in attrs_by_type.values()
        for attr in attrs
    )
    return [name for _, name in indexed_names]


def nonzero_features(df: DataFrame, *key: str) -> DataFrame:
    """Explode the feature vectors to long format, with one row per ``key`` and nonzero feature."""
    names = F.lit(feature_names(df))
    return (
        df.select(
            *key, F.posexplode(vector_to_array(F.col(FEATURES))).alias("slot", "value")
        )
        .where(F.col("value") != 0)
        .select(*key, "slot", F.get(names, "slot").alias("feature"), "value")
    )


def require_label(rows: DataFrame, label: str) -> None:
    """Raise ``ValueError`` if the label column is missing."""
    if label not in rows.columns:
        raise ValueError(f"The table has no label {label!r}")


def tasks_per_fit(spark: SparkSession, row_count: int, spec: ModelSpec) -> int:
    """Return the number of tasks that a fit on ``row_count`` rows can run in parallel."""
    sample_size = spec.fit_rows(row_count)
    if _uses_histogram_training(row_count, spec):
        return num_histogram_tasks(spark, sample_size, len(spec.numeric))
    return len(subforest_sizes(spec.trees)) * num_training_tasks(
        sample_size, spec.trees
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted forest with the vocabulary and spec used to train it."""

    spec: ModelSpec
    vocabulary: Vocabulary
    forest: Forest

    @classmethod
    def fit(
        cls, rows: DataFrame, spec: ModelSpec, vocabulary: Vocabulary | None = None
    ) -> "RiskModel":
        """Train the forest on ``rows``, fitting the vocabulary first if none is given.

        MLlib's bootstrap sampling depends on row position, so its input is repartitioned and sorted
        by key first. Histogram training samples by row hash. Either way, the result is independent
        of input order, cluster size, partition recomputation and concurrent fits.
        """
        require_label(rows, spec.label)
        row_count = rows.count()
        if row_count == 0:
            raise ValueError("There are no rows to train on")
        vocabulary = vocabulary or Vocabulary.fit(
            rows, spec.categorical, spec.max_indicators
        )
        if _uses_histogram_training(row_count, spec):
            return cls(
                spec,
                vocabulary,
                _fit_histogram_forest(rows, row_count, spec, vocabulary),
            )

        num_tasks = num_training_tasks(spec.fit_rows(row_count), spec.trees)
        train_df = (
            hash_sample(rows, spec.key, spec.fit_rows(row_count), row_count)
            .repartition(num_tasks, *spec.key)
            .sortWithinPartitions(*spec.key)
            .transform(with_feature_vector, spec, vocabulary)
            .select(dense_features(), spec.label)
        )
        forest = Forest.grow(
            train_df,
            num_tasks,
            spec.trees,
            spec.seed,
            labelCol=spec.label,
            minInstancesPerNode=spec.min_leaf_rows,
            maxDepth=spec.max_depth,
            featureSubsetStrategy="sqrt",
        )
        return cls(spec, vocabulary, forest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model written by :meth:`save`, including everything needed for scoring."""
        spec = read_spec(spark, path)
        loaders = [
            partial(
                Vocabulary.load,
                spark,
                f"{path}/vocabulary",
                spec.categorical,
                spec.max_indicators,
            ),
            partial(Forest.load, spark, f"{path}/forest"),
        ]
        vocabulary, forest = run_concurrently(spark, loaders)
        if forest.tree_count != spec.trees:
            raise ValueError(
                f"{path} holds {forest.tree_count} of its {spec.trees} trees"
            )
        return cls(spec, vocabulary, forest)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest, vocabulary and spec to a new directory."""
        writers = [
            partial(self.forest.save, spark, f"{path}/forest"),
            partial(self.vocabulary.save, spark, f"{path}/vocabulary"),
        ]
        run_concurrently(spark, writers)
        Location(spark, f"{path}/spec.json").write_text(
            json.dumps(asdict(self.spec), indent=2)
        )

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order."""
        return [*self.spec.numeric, *self.vocabulary.indicators]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``risk_pct`` and ``nonrisk_pct``, both in [0, 1], and the binary ``prediction``.

        The risk is the positive rate of the row's leaf, averaged over all trees. Scoring requires
        no shuffle or label column, and supports streaming DataFrames.
        """
        features_df = with_feature_vector(rows, self.spec, self.vocabulary)
        risk = F.col("risk_pct")
        return (
            self.forest.with_mean_prediction(features_df, "risk_pct")
            .drop(FEATURES)
            .withColumns({"nonrisk_pct": 1 - risk, "prediction": flag(risk > 0.5)})
        )

    def importances(self, spark: SparkSession, top: int = 20) -> DataFrame:
        """Return the ``top`` features ranked by normalized Gini importance."""
        importances = zip(self.feature_names, self.forest.importances(), strict=True)
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:top]
        return literal_table(
            spark, [(rank, *pair) for rank, pair in enumerate(ranked, 1)], IMPORTANCES
        )


def _uses_histogram_training(row_count: int, spec: ModelSpec) -> bool:
    is_large = spec.fit_rows(row_count) > MLLIB_MAX_ROWS
    return is_large and 0 < spec.max_depth <= _HISTOGRAM_MAX_DEPTH


def _fit_histogram_forest(
    rows: DataFrame, row_count: int, spec: ModelSpec, vocabulary: Vocabulary
) -> Forest:
    spark = rows.sparkSession
    numeric_cols = [F.col(name).cast("double") for name in spec.numeric]
    row_hash = F.xxhash64(*spec.key, *spec.numeric, *spec.categorical, spec.label)
    rows = rows.withColumn("_row_hash", row_hash)
    sample = (
        hash_sample(rows, ["_row_hash"], _BINNING_SAMPLE_ROWS, row_count)
        .select(numeric_cols)
        .toArrow()
    )
    edges = tuple(bin_edges(values.to_numpy()) for values in sample.columns)
    binning = Binning(edges, vocabulary.sizes)

    num_tasks = num_histogram_tasks(spark, spec.fit_rows(row_count), binning.width)
    sampled_df = hash_sample(rows, spec.key, spec.fit_rows(row_count), row_count)
    train_df = sampled_df.select(
        "_row_hash", spec.label, *numeric_cols, *vocabulary.slots()
    )
    trees = grow_trees(
        train_df,
        binning,
        spec.trees,
        spec.seed,
        spec.min_leaf_rows,
        spec.max_depth,
        tasks=num_tasks,
    )
    return Forest.of_trees(spark, trees, binning.edges)
