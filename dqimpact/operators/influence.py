"""Influence modelling: how much each quality measure moves each classifier's accuracy.

Per classifier an additive model ``accuracy ~ intercept + sum_j f_j(measure_j)`` is fitted, with
each ``f_j`` a step function over quantile bins (the ``terms`` table: one row per model, feature
and bin). All operators are keyed by ``model`` so the five classifiers are fitted in one plan.

The boosting itself needs only per-bin sums and bin-pair counts (see ``fit_additive``), whose
size is bounded by the number of bins whatever the number of datasets, so the rows are reduced by
a distributed aggregate first and only those small statistics reach the Python workers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqimpact.functions.columns import MEASURES, SCORE_PREFIX, hash_order, rank_bin
from dqimpact.operators.order_statistics import quantiles
from dqimpact.operators.prepare import count_smaller, holdout_size, take_first
from dqimpact.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

TERM_COLUMNS = ["model", "feature", "bin", "lower", "upper", "score", "weight", "intercept"]


def melt_scores(merged: DataFrame, prefix: str = SCORE_PREFIX) -> DataFrame:
    """One row per dataset and model with a non-null score; models whose scores are all NULL vanish."""
    score_cols = [c for c in merged.columns if c.startswith(prefix)]
    if not score_cols:
        raise ValueError(f"no score column starts with {prefix!r}")
    long = merged.unpivot(["dataset_id", *MEASURES], score_cols, "model", "balanced_accuracy")
    return long.where(F.col("balanced_accuracy").isNotNull()).select(
        "dataset_id",
        F.upper(F.substring("model", len(prefix) + 1, 100)).alias("model"),
        *MEASURES,
        "balanced_accuracy",
    )


def impute_median(melted: DataFrame) -> DataFrame:
    """Missing measures become the median of that measure over the same model's rows.

    ``n_filled`` counts the measures filled in the row. A measure with no value for a model stays
    NULL. (The medians use every row of the model, so they are taken before any train/test split.)
    """
    long = melted.unpivot(["model"], MEASURES, "measure", "value")
    med = quantiles(long, ["model", "measure"], "value", [0.5]).groupBy("model").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("q")[0])).alias(f"_med_{m}") for m in MEASURES]
    )
    # one row per model: a bounded broadcast
    j = melted.join(F.broadcast(med), "model", "left")
    filled = sum(
        (F.col(m).isNull() & F.col(f"_med_{m}").isNotNull()).cast("int") for m in MEASURES
    )
    return j.select(
        "dataset_id",
        "model",
        *[F.coalesce(F.col(m), F.col(f"_med_{m}")).alias(m) for m in MEASURES],
        "balanced_accuracy",
        filled.cast("int").alias("n_filled"),
    )


def holdout_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Unstratified repeatable split per model: the first ceil(0.2 n) rows in the order of the
    MD5 of ``"<seed>:<dataset_id>"`` are test. Models with the same datasets share the split."""
    quota = rows.groupBy("model").agg(holdout_size(F.count(F.lit(1)), test_share).alias("n_test"))
    flagged = take_first(
        rows, ["model"], hash_order("dataset_id", seed=seed), "dataset_id", quota, "n_test", "_test"
    )
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def _long_training(rows: DataFrame) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    return train.unpivot(["dataset_id", "model", "balanced_accuracy"], MEASURES, "feature", "x")


def _binned(rows: DataFrame, bins: int) -> DataFrame:
    """Training values with their quantile bin per (model, feature); n is the model's training rows."""
    long = _long_training(rows)
    n = rows.where(F.col("split") == "train").groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    ranked = count_smaller(long, ["model", "feature"], "x").join(n, "model")
    return ranked.where(F.col("x").isNotNull()).withColumn(
        "bin", rank_bin(F.col("smaller"), F.col("_n"), bins)
    )


def bin_mean_terms(rows: DataFrame, bins: int = 8) -> DataFrame:
    """Terms built exactly from centred bin means of the training rows (no boosting).

    intercept = mean training accuracy of the model; per (feature, bin) the score is the bin's mean
    accuracy minus the intercept, so the weight-weighted mean of each feature's scores is 0.
    """
    b = _binned(rows, bins)
    icpt = rows.where(F.col("split") == "train").groupBy("model").agg(
        F.avg("balanced_accuracy").alias("intercept")
    )
    t = b.groupBy("model", "feature", "bin").agg(
        F.min("x").alias("lower"),
        F.max("x").alias("upper"),
        F.avg("balanced_accuracy").alias("_mean"),
        F.count(F.lit(1)).cast("double").alias("weight"),
    )
    return t.join(icpt, "model").select(
        "model", "feature", "bin", "lower", "upper",
        (F.col("_mean") - F.col("intercept")).alias("score"), "weight", "intercept",
    )


def monotonize(terms: DataFrame) -> DataFrame:
    """Replace each step function by its weighted least-squares monotone fit.

    Direction: decreasing when the Spearman correlation of bin order with score is negative,
    else increasing. The fit is the min-max formula ``f_i = max_{a<=i} min_{b>=i} wmean(a..b)``
    computed with prefix sums and a self-join over bins (bounded by bins^3 per feature), so the
    weighted mean is kept. The terms are checkpointed first: they are small (bounded by bins) and
    the self-joins below would otherwise repeat their whole lineage.
    """
    terms = cut_lineage(terms)
    key = ["model", "feature"]
    w_key = Window.partitionBy(*key)
    t = terms.withColumn("_pos", F.row_number().over(w_key.orderBy("bin")))
    ties = Window.partitionBy(*key, "score")
    t = t.withColumn(
        "_srank",
        F.rank().over(w_key.orderBy("score")) + (F.count(F.lit(1)).over(ties) - 1) / 2.0,
    )
    direction = t.groupBy(*key).agg(F.corr(F.col("_pos").cast("double"), "_srank").alias("_rho"))
    t = t.join(direction, key).withColumn(
        "_sign", F.when(F.col("_rho") < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    )
    cum = w_key.orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_cw", F.sum("weight").over(cum)).withColumn(
        "_cs", F.sum(F.col("weight") * F.col("score") * F.col("_sign")).over(cum)
    )
    a = t.select(*key, F.col("_pos").alias("a"), (F.col("_cw") - F.col("weight")).alias("cw0"),
                 (F.col("_cs") - F.col("weight") * F.col("score") * F.col("_sign")).alias("cs0"))
    b = t.select(*key, F.col("_pos").alias("b"), F.col("_cw").alias("cw1"), F.col("_cs").alias("cs1"))
    seg = a.join(b, key).where(F.col("a") <= F.col("b")).select(
        *key, "a", "b", ((F.col("cs1") - F.col("cs0")) / (F.col("cw1") - F.col("cw0"))).alias("m")
    )
    i = t.select(*key, F.col("_pos").alias("i"))
    inner = seg.join(i, key).where((F.col("a") <= F.col("i")) & (F.col("i") <= F.col("b")))
    inner = inner.groupBy(*key, "i", "a").agg(F.min("m").alias("m"))
    fit = inner.groupBy(*key, "i").agg(F.max("m").alias("_fit"))
    out = t.join(fit.withColumnRenamed("i", "_pos"), [*key, "_pos"])
    return out.select(
        "model", "feature", "bin", "lower", "upper",
        (F.col("_fit") * F.col("_sign")).alias("score"), "weight", "intercept",
    )


def predict_additive(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """intercept + each measure's bin score; a value takes the bin with the greatest lower edge
    at or below it, values below every edge the first bin. A missing value contributes 0."""
    long = rows.unpivot(
        ["dataset_id", "model", "split", "balanced_accuracy"], MEASURES, "feature", "x"
    )
    # terms has at most models x measures x bins rows, so broadcasting it is bounded
    tb = F.broadcast(terms.select("model", "feature", "bin", "lower", "score"))
    j = long.join(tb, ["model", "feature"], "left")
    per = j.groupBy("dataset_id", "model", "split", "balanced_accuracy", "feature", "x").agg(
        F.max(F.when(F.col("lower") <= F.col("x"), F.struct("lower", "score"))).alias("_hit"),
        F.min_by("score", "bin").alias("_first"),
    )
    contrib = F.when(F.col("x").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.col("_hit.score"), F.col("_first"), F.lit(0.0))
    )
    summed = per.groupBy("dataset_id", "model", "split", "balanced_accuracy").agg(
        F.sum(contrib).alias("_sum")
    )
    icpt = terms.groupBy("model").agg(F.first("intercept").alias("intercept"))
    return summed.join(F.broadcast(icpt), "model", "left").select(
        "dataset_id", "model", "split", "balanced_accuracy",
        (F.coalesce(F.col("intercept"), F.lit(0.0)) + F.col("_sum")).alias("prediction"),
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Test MAE, MSE and RMSE per model, with train and test sizes."""
    e = F.col("prediction") - F.col("balanced_accuracy")
    test = F.col("split") == "test"
    m = predictions.groupBy("model").agg(
        F.avg(F.when(test, F.abs(e))).alias("mae"),
        F.avg(F.when(test, e * e)).alias("mse"),
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(test).alias("test_size"),
    )
    return m.select("model", "mae", "mse", F.sqrt("mse").alias("rmse"), "train_size", "test_size")


def shape_functions(terms: DataFrame) -> DataFrame:
    """Each score paired with its bin's lower edge, in bin order (the last edge is not a point)."""
    w = Window.partitionBy("model", "feature").orderBy("bin")
    return terms.select(
        "model", "feature", F.row_number().over(w).cast("int").alias("position"),
        F.col("lower").alias("x"), F.col("score").alias("contribution"),
    )


def _measure_order() -> F.Column:
    return F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("feature"))


def term_importance(terms: DataFrame) -> DataFrame:
    """Mean absolute score weighted by training rows per model and measure, ranked."""
    imp = terms.groupBy("model", "feature").agg(
        (F.sum(F.col("weight") * F.abs("score")) / F.sum("weight")).alias("importance")
    )
    w = Window.partitionBy("model").orderBy(F.desc("importance"), _measure_order())
    return imp.select("model", "feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def influence_matrix(terms: DataFrame, decimals: int = 2) -> DataFrame:
    """Unweighted mean absolute score as a percentage of the model's total, halves to even."""
    m = terms.groupBy("model", "feature").agg(F.avg(F.abs("score")).alias("_m"))
    tot = F.sum("_m").over(Window.partitionBy("model"))
    return m.select(
        "model", "feature",
        F.bround(F.when(tot != 0, 100 * F.col("_m") / tot), decimals).alias("percent"),
    )


# ---------------------------------------------------------------------------------------------
# Boosted additive model


def _boost_group(pdf: pd.DataFrame, n_features: int, max_rounds: int, learning_rate: float,
                 patience: int, min_leaf: int) -> pd.DataFrame:
    """Cyclic boosting of one (model, bag) from its sufficient statistics.

    Under squared error the residual sum of bin b of feature j is
    ``SY[j,b] - b0*N[j,b] - sum_{k!=j} P[j,k][b,:] @ f_k - N[j,b]*f_j[b]``, so one pass over the
    statistics replaces a pass over the rows. Each step adds ``learning_rate`` times the leaf means
    of the best single split of the feature's ordered bins. Validation error is computed from the
    validation statistics the same way and stops the rounds early.
    """
    model = pdf["model"].iloc[0]
    bag = int(pdf["bag"].iloc[0])
    nb = np.zeros(n_features, dtype=int)
    marg = pdf[pdf["kind"] == "bin"]
    for j in range(n_features):
        sel = marg[marg["j"] == j]
        nb[j] = int(sel["b"].max()) + 1 if len(sel) else 0

    def tables(val: bool):
        part = pdf[pdf["is_val"] == val]
        n = [np.zeros(nb[j]) for j in range(n_features)]
        sy = [np.zeros(nb[j]) for j in range(n_features)]
        pair = {}
        for r in part[part["kind"] == "bin"].itertuples():
            n[r.j][r.b] += r.cnt
            sy[r.j][r.b] += r.sy
        for j in range(n_features):
            for k in range(n_features):
                if j != k:
                    pair[(j, k)] = np.zeros((nb[j], nb[k]))
        for r in part[part["kind"] == "pair"].itertuples():
            pair[(r.j, r.k)][r.b, r.c] += r.cnt
        tot = part[part["kind"] == "total"]
        total_n = float(tot["cnt"].sum())
        total_sy = float(tot["sy"].sum())
        total_syy = float(tot["syy"].sum())
        return n, sy, pair, total_n, total_sy, total_syy

    n_t, sy_t, p_t, tn, tsy, _ = tables(False)
    n_v, sy_v, p_v, vn, vsy, vsyy = tables(True)
    b0 = tsy / tn if tn > 0 else 0.0
    f = [np.zeros(nb[j]) for j in range(n_features)]

    def val_sse(fs):
        if vn == 0:
            return 0.0
        cross = b0 * vsy + sum(float(fs[k] @ sy_v[k]) for k in range(n_features))
        sq = vn * b0 * b0 + 2 * b0 * sum(float(n_v[k] @ fs[k]) for k in range(n_features))
        for k in range(n_features):
            sq += float(n_v[k] @ (fs[k] * fs[k]))
            for m in range(n_features):
                if m != k:
                    sq += float(fs[k] @ (p_v[(k, m)] @ fs[m]))
        return vsyy - 2 * cross + sq

    best = val_sse(f)
    best_f = [x.copy() for x in f]
    since = 0
    for _ in range(max_rounds):
        for j in range(n_features):
            if nb[j] < 2:
                continue
            other = sum((p_t[(j, k)] @ f[k] for k in range(n_features) if k != j), np.zeros(nb[j]))
            resid = sy_t[j] - b0 * n_t[j] - other - n_t[j] * f[j]
            cn = np.cumsum(n_t[j])
            cr = np.cumsum(resid)
            tn_j, tr_j = cn[-1], cr[-1]
            left_n, left_r = cn[:-1], cr[:-1]
            right_n, right_r = tn_j - left_n, tr_j - left_r
            ok = (left_n >= min_leaf) & (right_n >= min_leaf)
            if not ok.any():
                continue
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(ok, left_r**2 / left_n + right_r**2 / right_n, -np.inf)
            s = int(np.argmax(gain))
            step = np.empty(nb[j])
            step[: s + 1] = left_r[s] / left_n[s]
            step[s + 1:] = right_r[s] / right_n[s]
            f[j] = f[j] + learning_rate * step
        err = val_sse(f)
        if err < best - 1e-12:
            best, best_f, since = err, [x.copy() for x in f], 0
        else:
            since += 1
            if since >= patience:
                break
    rows = [
        (model, bag, j, b, float(best_f[j][b]), float(b0))
        for j in range(n_features)
        for b in range(nb[j])
    ]
    return pd.DataFrame(rows, columns=["model", "bag", "j", "bin", "score", "intercept"])


def fit_additive(rows: DataFrame, bins: int = 64, bags: int = 8, validation_share: float = 0.15,
                 learning_rate: float = 0.04, max_rounds: int = 2000, patience: int = 50,
                 min_leaf: int = 2, seed: int = 42) -> DataFrame:
    """Explainable boosting regressor without interactions, one per model, as ``terms``.

    Training rows (``split = "train"``) are binned per model and feature into at most ``bins``
    quantile bins. For each of ``bags`` bags a hashed ``validation_share`` of the rows is held out
    for early stopping. Per (model, bag, holdout flag) one distributed aggregate collects bin
    counts and accuracy sums and the bin-pair counts of every two features; boosting runs on those
    in ``applyInPandas``. Bag results are averaged and each function is centred on its training
    weights, the shift going to the intercept.
    """
    feats = MEASURES
    fidx = F.array_position(F.array(*[F.lit(m) for m in feats]), F.col("feature")).cast("int") - 1
    binned = _binned(rows, bins).withColumn("j", fidx)
    per_row = binned.groupBy("dataset_id", "model", "balanced_accuracy").agg(
        F.map_from_entries(F.collect_list(F.struct("j", "bin"))).alias("bins")
    )
    bag_rows = per_row.withColumn("bag", F.explode(F.sequence(F.lit(0), F.lit(bags - 1)))).withColumn(
        "is_val",
        F.pmod(F.xxhash64(F.lit(seed), F.col("bag"), F.col("dataset_id")), F.lit(10000))
        < int(validation_share * 10000),
    )
    y = F.col("balanced_accuracy")
    g = ["model", "bag", "is_val"]
    singles = bag_rows.select(*g, y.alias("y"), F.explode("bins").alias("j", "b")).groupBy(*g, "j", "b").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("y").alias("sy")
    ).select(*g, F.lit("bin").alias("kind"), "j", "b", F.lit(-1).alias("k"), F.lit(-1).alias("c"),
             "cnt", "sy", F.lit(0.0).alias("syy"))
    pairs_src = bag_rows.select(*g, F.explode("bins").alias("j", "b"), "bins")
    pairs = pairs_src.select(*g, "j", "b", F.explode("bins").alias("k", "c")).where(F.col("j") != F.col("k"))
    pairs = pairs.groupBy(*g, "j", "b", "k", "c").agg(F.count(F.lit(1)).alias("cnt")).select(
        *g, F.lit("pair").alias("kind"), "j", "b", "k", "c", "cnt", F.lit(0.0).alias("sy"),
        F.lit(0.0).alias("syy"),
    )
    totals = bag_rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")
    ).select(*g, F.lit("total").alias("kind"), F.lit(-1).alias("j"), F.lit(-1).alias("b"),
             F.lit(-1).alias("k"), F.lit(-1).alias("c"), "cnt", "sy", "syy")
    stats = singles.unionByName(pairs).unionByName(totals)

    n_features = len(feats)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _boost_group(pdf, n_features, max_rounds, learning_rate, patience, min_leaf)

    boosted = stats.groupBy("model", "bag").applyInPandas(
        run, "model string, bag int, j int, bin int, score double, intercept double"
    )
    avg = boosted.groupBy("model", "j", "bin").agg(F.avg("score").alias("score"))
    icpt = boosted.groupBy("model", "bag").agg(F.first("intercept").alias("i")).groupBy("model").agg(
        F.avg("i").alias("intercept")
    )
    edges = binned.groupBy("model", "j", "feature", "bin").agg(
        F.min("x").alias("lower"), F.max("x").alias("upper"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    t = edges.join(avg, ["model", "j", "bin"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    wmean = t.groupBy("model", "feature").agg(
        (F.sum(F.col("weight") * F.col("score")) / F.sum("weight")).alias("_m")
    )
    shift = wmean.groupBy("model").agg(F.sum("_m").alias("_shift"))
    t = t.join(wmean, ["model", "feature"]).join(icpt, "model").join(shift, "model")
    return t.select(
        "model", "feature", "bin", "lower", "upper", (F.col("score") - F.col("_m")).alias("score"),
        "weight", (F.col("intercept") + F.col("_shift")).alias("intercept"),
    )
