"""Jobs over the pool table: cleaning, validation, the shared split and the per-feature measures.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame. They
all start from ``prepare_pool``, which builds the same lazy plan for copies, checks and split, so
jobs composed together share one plan and Spark reuses its exchanges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.operators import classify, inventory, prepare, quality, summarize
from dqimpact.session import new_output_dir
from dqimpact.sources.tables import read_pool


@dataclass
class PreparedPool:
    raw: DataFrame  # module_rows as stored
    rows: DataFrame  # one row per row_id: row_id, dataset_id, target, features
    checks: DataFrame  # validate_pool result with class counts
    split: DataFrame  # usable rows with split = train/test
    names: DataFrame  # dataset_id, feature_names (first row by row_id)

    @property
    def train(self) -> DataFrame:
        return quality.training_rows(self.split)


def prepare_pool(spark: SparkSession, tables_dir: str) -> PreparedPool:
    raw = read_pool(spark, tables_dir)
    full = prepare.dedupe_rows(raw)
    checks = prepare.validate_pool(full)
    rows = full.select("row_id", "dataset_id", "target", "features")
    split = prepare.stratified_split(rows, checks)
    names = quality.dataset_names(full)
    return PreparedPool(raw, rows, checks, split, names)


def dedupe_module_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove re-delivered copies (one row per row_id, earliest load) and write the pool table."""
    raw = read_pool(spark, tables_dir)
    out = new_output_dir(spark, "pool")
    prepare.dedupe_rows(raw).write.parquet(out)
    return spark.read.parquet(out).select(*prepare.POOL_COLUMNS)


def validate_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable or not, with the first reason, for every dataset of the pool."""
    p = prepare_pool(spark, tables_dir)
    return p.checks.select("dataset_id", "ok", "reason", "n_rows")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared class-preserving 80/20 split of every usable dataset."""
    p = prepare_pool(spark, tables_dir)
    return p.split.select("dataset_id", "row_id", "target", "split")


def to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long view of the pool: one row per feature element."""
    rows = prepare.dedupe_rows(read_pool(spark, tables_dir)).drop("loaded_at")
    return prepare.to_cells(rows).select(
        "dataset_id", "row_id", "target", "position", "feature", "value"
    )


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows and feature count of every usable dataset."""
    return quality.dataset_shape(prepare_pool(spark, tables_dir).train)


def class_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class imbalance C2 of every usable dataset's training split."""
    return quality.class_imbalance(prepare_pool(spark, tables_dir).train)


@dataclass
class TrainingProfile:
    pool: PreparedPool
    cells: DataFrame
    shape: DataFrame
    counts: DataFrame
    vc: DataFrame


def training_profile(spark: SparkSession, tables_dir: str) -> TrainingProfile:
    p = prepare_pool(spark, tables_dir)
    train = p.train
    cells = quality.training_cells(train)
    return TrainingProfile(
        p, cells, quality.dataset_shape(train), quality.class_counts(train), quality.value_counts(cells)
    )


def discretize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-frequency bin of every training cell."""
    t = training_profile(spark, tables_dir)
    return quality.discretize(t.cells, t.shape)


def _entropy(t: TrainingProfile) -> DataFrame:
    return quality.feature_entropy(t.vc, t.counts)


def feature_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature, label and joint entropies of every binned training feature."""
    t = training_profile(spark, tables_dir)
    e = quality.with_feature_name(_entropy(t), t.pool.names)
    return e.select("dataset_id", "position", "feature", "h_feature", "h_target", "h_joint")


def mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual information of every binned training feature with the label."""
    t = training_profile(spark, tables_dir)
    mi = quality.with_feature_name(quality.mutual_information(_entropy(t)), t.pool.names)
    return mi.select("dataset_id", "position", "feature", "mi")


def irrelevant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One minus the mean mutual information per dataset."""
    t = training_profile(spark, tables_dir)
    return quality.irrelevant_features(quality.mutual_information(_entropy(t)))


def noise_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noise-to-signal ratio per dataset, before normalising across datasets."""
    return quality.noise_ratio(_entropy(training_profile(spark, tables_dir)))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, fences and outlying training cells per dataset and feature."""
    t = training_profile(spark, tables_dir)
    o = quality.with_feature_name(quality.iqr_outliers(t.vc), t.pool.names)
    return o.select("dataset_id", "position", "feature", "q1", "q3", "lower", "upper", "n_outliers")


def outlier_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of training cells outside the Tukey fences, per dataset."""
    t = training_profile(spark, tables_dir)
    return quality.outlier_rate(quality.iqr_outliers(t.vc), t.shape)


def approx_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier counts from approximate quartiles, with bounded memory per feature."""
    t = training_profile(spark, tables_dir)
    o = quality.with_feature_name(quality.approx_iqr_outliers(t.cells), t.pool.names)
    return o.select("dataset_id", "position", "feature", "q1", "q3", "lower", "upper", "n_outliers")


def gaussian_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes predictions for every test row."""
    return classify.gaussian_nb(prepare_pool(spark, tables_dir).split)


def naive_bayes_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes balanced accuracy per usable dataset."""
    p = prepare_pool(spark, tables_dir)
    return classify.naive_bayes_benchmark(p.split, p.checks)


def imbalance_and_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which datasets are the most imbalanced, and how many of their cells are outliers?"""
    t = training_profile(spark, tables_dir)
    imb = quality.class_imbalance(t.pool.train)
    out = quality.outlier_rate(quality.iqr_outliers(t.vc), t.shape)
    return imb.join(out, "dataset_id").join(t.shape, "dataset_id").orderBy(
        F.desc("class_imbalance"), "dataset_id"
    )


def _full_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row_id with every column but the load time."""
    return prepare.dedupe_rows(read_pool(spark, tables_dir)).drop("loaded_at")


def pool_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows, width, cells, header lists, constants, repeats, conflicts, gaps, labels."""
    return inventory.pool_inventory(_full_rows(spark, tables_dir))


def constant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with a single usable value across their whole dataset."""
    rows = _full_rows(spark, tables_dir)
    const = inventory.constant_positions(rows)
    names = quality.dataset_names(rows)
    return quality.with_feature_name(const, names).select(
        "dataset_id", "position", "feature", "value", "n_values"
    )


def conflicting_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose exact feature vector appears in their dataset with both labels."""
    return inventory.conflicting_label_rows(_full_rows(spark, tables_dir))


def approx_distinct_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct feature vectors per dataset."""
    return inventory.approx_distinct_vectors(_full_rows(spark, tables_dir))


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, min, max, mean, sd and quartiles of every feature of every usable dataset (all rows)."""
    p = prepare_pool(spark, tables_dir)
    cells = prepare.to_cells(prepare.valid_rows(p.rows, p.checks).select("dataset_id", "row_id", "features"))
    keys = ["dataset_id", "position"]
    counts = cells.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count("*").alias("cnt"))
    s = summarize.summary_stats(cells, keys, "value", quartiles=quality.quartiles(counts))
    return quality.with_feature_name(s, p.names).select(
        "dataset_id", "position", "feature", "n", "min", "max", "mean", "sd", "q25", "q75"
    )
