"""Profiling stage: the five quality measures of every usable dataset, and the jobs around it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.functions.columns import MEASURES, SCORE_PREFIX, hash_order
from dqimpact.operators import classify, drift, graph, prepare, quality, strata, summarize
from dqimpact.plans.pool import PreparedPool, prepare_pool
from dqimpact.session import cut_lineage, new_output_dir
from dqimpact.sources.tables import QUALITY_LOG, read_pool, read_table

QUALITY_COLUMNS = ["dataset_id", *MEASURES]


def _blocked(p: PreparedPool, block_size: int = graph.BLOCK_ROWS) -> DataFrame:
    return cut_lineage(graph.with_blocks(p.train, block_size))


def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gower distance of every pair of training rows within each dataset."""
    return graph.pairwise_distances(_blocked(prepare_pool(spark, tables_dir), block_size=2048))


def spanning_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum spanning tree of each dataset's training rows."""
    return graph.spanning_tree(_blocked(prepare_pool(spark, tables_dir)))


def class_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N1 class overlap of each usable dataset's training split."""
    p = prepare_pool(spark, tables_dir)
    tree = graph.spanning_tree(_blocked(p))
    return graph.class_overlap(tree, p.train)


def raw_measures(p: PreparedPool) -> DataFrame:
    """``dataset_id`` and the five measures with noise before normalising (``noise_raw``)."""
    train = p.train
    cells = quality.training_cells(train)
    vc = cut_lineage(quality.value_counts(cells))
    shape = quality.dataset_shape(train)
    counts = quality.class_counts(train)
    entropy = quality.feature_entropy(vc, counts)
    tree = graph.spanning_tree(_blocked(p))
    parts = [
        quality.class_imbalance(train),
        graph.class_overlap(tree, train),
        quality.noise_ratio(entropy),
        quality.irrelevant_features(quality.mutual_information(entropy)),
        quality.outlier_rate(quality.iqr_outliers(vc), shape),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "dataset_id", "left")
    return out.select("dataset_id", "class_imbalance", "class_overlap", "noise_raw", "irrelevant_features", "outlier")


def normalise_noise(raw: DataFrame) -> DataFrame:
    scaled = prepare.minmax_normalize(raw, "noise_raw", "noise")
    return scaled.select(*QUALITY_COLUMNS)


def quality_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, PreparedPool]:
    p = prepare_pool(spark, tables_dir)
    raw = cut_lineage(raw_measures(p))
    return normalise_noise(raw), p


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 end to end: measures of every usable dataset, noise normalised across datasets.

    Writes the quality table, the rejected datasets with reasons, and the summary-statistics and
    co-occurrence tables of the profiling report; returns the quality table.
    """
    q, p = quality_table(spark, tables_dir)
    out = new_output_dir(spark, "profile")
    q.write.parquet(f"{out}/quality")
    written = spark.read.parquet(f"{out}/quality")
    p.checks.where(~F.col("ok")).select("dataset_id", "reason", "n_rows").write.parquet(f"{out}/rejected")
    long = summarize.long_measures(written, ["dataset_id"])
    summarize.summary_stats(long, ["issue"], decimals=4).write.parquet(f"{out}/summary")
    summarize.issue_cooccurrence(written).write.parquet(f"{out}/cooccurrence")
    return written


def quality_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh quality profile of every usable dataset against its latest logged quality row, per
    measure, flagging measures that moved since the last reported run."""
    q, _ = quality_table(spark, tables_dir)
    return drift.quality_drift(cut_lineage(q), read_table(spark, tables_dir, QUALITY_LOG))


def sampled_class_overlap(spark: SparkSession, tables_dir: str, sample_rows: int = 2000) -> DataFrame:
    """N1 estimated on an explicit class-stratified sample of at most ``sample_rows`` training rows
    per dataset (hash-ordered, so repeatable); smaller datasets are used whole.

    Returns ``dataset_id, n_train, sample_size, class_overlap, exact`` so the estimate is never
    mistaken for the exact measure.
    """
    p = prepare_pool(spark, tables_dir)
    train = p.train
    counts = quality.class_counts(train)
    quota = counts.select(
        "dataset_id",
        F.inline(F.array(
            F.struct(F.lit(0).alias("target"), F.least(F.col("n0"), F.greatest(F.lit(1), F.round(F.col("n0") * sample_rows / F.col("n_rows")))).cast("long").alias("q")),
            F.struct(F.lit(1).alias("target"), F.least(F.col("n1"), F.greatest(F.lit(1), F.round(F.col("n1") * sample_rows / F.col("n_rows")))).cast("long").alias("q")),
        )),
    )
    sampled = prepare.take_first(
        train, ["dataset_id", "target"], hash_order("dataset_id", "row_id", seed=7), "row_id", quota, "q", "_in"
    ).where("_in").drop("_in")
    sampled = cut_lineage(sampled)
    tree = graph.spanning_tree(cut_lineage(graph.with_blocks(sampled)))
    est = graph.class_overlap(tree, sampled)
    size = sampled.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("sample_size"))
    return counts.select("dataset_id", F.col("n_rows").alias("n_train")).join(size, "dataset_id").join(
        est, "dataset_id"
    ).withColumn("exact", F.col("sample_size") == F.col("n_train"))


def nb_merged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    q, p = quality_table(spark, tables_dir)
    q = cut_lineage(q)
    nb = classify.naive_bayes_benchmark(p.split, p.checks)
    merged = q.join(nb.select("dataset_id", F.col("balanced_accuracy").alias(SCORE_PREFIX + "nb")), "dataset_id")
    return q, cut_lineage(merged)


def nb_quality_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact study for naive Bayes: profile, score, and rank every issue-pair interaction."""
    q, merged = nb_merged(spark, tables_dir)
    out = new_output_dir(spark, "nb-study")
    q.write.parquet(f"{out}/quality")
    merged.write.parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    sweep = strata.interaction_sweep(merged, models=["NB"])
    ranked = strata.rank_interactions(sweep)
    return ranked.select(
        "model", "primary_issue", "secondary_issue", "f_statistic", "p_value", "groups_tested",
        "average_interaction", "significant", "strength_class", "rank", "error",
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def refresh_quality(spark: SparkSession, pool: DataFrame, state_dir: str, batch: str = "month") -> DataFrame:
    """Keep a quality table current as pool rows arrive, recomputing only touched datasets.

    Rows are taken in batches of ``loaded_at`` (``batch`` is a ``date_trunc`` unit). In each turn, the
    earliest batch with a row_id not in ``state_dir/rows`` is taken: the datasets of its new rows are
    recomputed over all their rows loaded so far (a re-delivered copy of a seen row touches
    nothing), and their raw measures (noise before normalising, or a removal when the dataset is
    no longer usable) are appended to ``state_dir/measures`` under the turn's number; then the rows
    are. A turn that was stopped between the two is taken again under a new number, and its later measures
    count. So rows that come later in a period already seen are not missed, and a restart resumes with
    the first rows not yet recorded. The result renormalises noise over the latest raw measures of every
    dataset.
    """
    measures_path = f"{state_dir}/measures"
    rows_path = f"{state_dir}/rows"
    keyed = pool.withColumn("_batch", F.date_trunc(batch, "loaded_at"))
    while True:
        seen = _read_or_none(spark, rows_path)
        new = keyed if seen is None else keyed.join(seen, "row_id", "left_anti")
        b = new.agg(F.min("_batch")).first()[0]
        if b is None:
            break
        reached = b if seen is None else seen.agg(F.max("batch")).first()[0]
        earlier = _read_or_none(spark, measures_path)
        turn = 0 if earlier is None else earlier.agg(F.coalesce(F.max("turn") + 1, F.lit(0))).first()[0]
        new = cut_lineage(new.where(F.col("_batch") == F.lit(b)).select("row_id", "dataset_id").distinct())
        touched = new.select("dataset_id").distinct()
        upto = keyed.where(F.col("_batch") <= F.lit(max(b, reached))).drop("_batch").join(
            touched, "dataset_id", "left_semi"
        )
        full = prepare.dedupe_rows(upto)
        checks = prepare.validate_pool(full)
        rows = full.select("row_id", "dataset_id", "target", "features")
        p = PreparedPool(upto, rows, checks, prepare.stratified_split(rows, checks), quality.dataset_names(full))
        raw = raw_measures(p)
        upd = touched.join(raw, "dataset_id", "left").withColumn("removed", F.col("class_imbalance").isNull())
        upd.withColumn("turn", F.lit(turn)).write.mode("append").parquet(measures_path)
        new.select("row_id", F.lit(b).alias("batch")).write.mode("append").parquet(rows_path)
    m = _read_or_none(spark, measures_path)
    if m is None:
        return spark.createDataFrame([], ", ".join(f"{c} double" if c != "dataset_id" else "dataset_id long" for c in QUALITY_COLUMNS))
    latest = m.groupBy("dataset_id").agg(F.max_by(F.struct(*[c for c in m.columns if c != "dataset_id"]), "turn").alias("r"))
    current = latest.select("dataset_id", "r.*").where(~F.col("removed"))
    return normalise_noise(current.select("dataset_id", "class_imbalance", "class_overlap", "noise_raw",
                                          "irrelevant_features", "outlier"))


def incremental_quality_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replay the pool's loads month by month; the final quality table.

    Without ``state_dir``, the folder of an earlier run, it starts afresh.
    """
    return refresh_quality(spark, read_pool(spark, tables_dir), state_dir or new_output_dir(spark, "quality-refresh"))
