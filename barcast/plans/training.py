"""Training jobs: fit, evaluate, save and log forecasting models, and scoring with
the current model.

Feature rows are written once to the checkpoint folder per job, so fitting,
counting and scoring read them without recomputing the windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds
from barcast.operators import clean, dedupe, direction, intervals, lines, reasons, split
from barcast.operators import model as mdl
from barcast.operators.features import CHANGE_FEATURES, LEVEL_FEATURES, bar_windows, feature_rows, last_bar_windows, latest_bars
from barcast.operators.metrics import forecast_metrics as metric_table
from barcast.plans import bars as bar_jobs
from barcast.plans import tracking_store as ts_store
from barcast.plans.analysis import BROAD_INDEX
from barcast.plans.workspace import fresh_area, materialize, series_folders
from barcast.sources.csv_bars import read_bar_csv, write_bar_csv

DEFAULT_FRACTION = 0.8
EXPERIMENTS = {"change": "change-forest", "level": "level-forest"}
#: Fits that run side by side, and the training rows from which one runs alone: each keeps
#: its own copy of the rows, and one fit of so many rows already busies every core.
PARALLEL_FITS, ROWS_TO_FIT_ALONE = 4, 1_000_000


def fits_at_once(train_rows: int) -> int:
    return PARALLEL_FITS if train_rows < ROWS_TO_FIT_ALONE else 1


def model_rows(spark: SparkSession, data_dir: str, bars: DataFrame | None = None) -> DataFrame:
    """Feature rows of ``bars`` (by default the data folder's) with the columns of both presets, written once for reuse."""
    w = feature_rows(bar_windows(bar_jobs.bars(spark, data_dir) if bars is None else bars))
    cols = ["series", "pos", "ts", "close", *CHANGE_FEATURES, *[c for c in LEVEL_FEATURES if c not in CHANGE_FEATURES], "label_original", "label"]
    return materialize(w.select(*cols))


def in_range(lo: int | None, hi: int | None):
    s = wall_seconds("ts")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (s > lo)
    if hi is not None:
        cond = cond & (s <= hi)
    return cond


def evaluate(model: PipelineModel, rows: DataFrame, preset: mdl.Preset) -> dict:
    """Row count and price errors of the model's forecast on ``rows``."""
    r = metric_table(mdl.score(model, rows, preset), count_name="n").first()
    return {"n": r["n"], "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


def naive_errors(rows: DataFrame) -> dict:
    r = metric_table(rows.withColumn("forecast", F.col("close")), count_name="n").first()
    return {"n": r["n"], "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


def run_params(preset: mdl.Preset, fraction: float) -> dict:
    return {
        "model_type": preset.model_type,
        **{k: v for k, v in preset.settings.items()},
        "train_fraction": fraction,
        "features": ",".join(preset.features),
    }


def fit_and_log(
    spark: SparkSession,
    data_dir: str,
    train: DataFrame,
    test: DataFrame,
    preset: mdl.Preset,
    fraction: float,
    experiment: str,
    run_name: str,
    train_rows: int,
    seed: int = mdl.DEFAULT_SEED,
    save_model: bool = True,
) -> tuple[dict, PipelineModel]:
    """Fit on ``train``, score ``test`` on price, save the model under the run id and log the run."""
    started = datetime.now()
    model = mdl.fit(train, preset, seed)
    run_id = ts_store.new_run_id()
    path = mdl.save(model, ts_store.model_dir(spark, data_dir, run_id)) if save_model else None
    m = evaluate(model, test, preset)
    metrics = {"train_rows": train_rows, "test_rows": m["n"], "rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]}
    ts_store.log_run(spark, data_dir, run_id, experiment, run_name, started, run_params(preset, fraction), metrics, path)
    return {"run_id": run_id, "model_path": path, **metrics}, model


def train_run(
    spark: SparkSession, data_dir: str, preset: mdl.Preset = mdl.CHANGE, fraction: float = DEFAULT_FRACTION, seed: int = mdl.DEFAULT_SEED,
    bars: DataFrame | None = None,
) -> tuple[dict, PipelineModel]:
    """Split at ``fraction`` of the time, fail early on an empty side, then fit, evaluate, save and log.

    The bars are the data folder's unless given; models and run records are kept under its name.
    """
    if not 0 < fraction < 1:
        raise ValueError("train fraction must be strictly between 0 and 1")
    rows = model_rows(spark, data_dir, bars)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    train_n, _ = split.split_counts(rows, cut)
    return fit_and_log(
        spark, data_dir, rows.where(in_range(None, cut)), rows.where(in_range(cut, None)), preset, fraction,
        EXPERIMENTS[preset.name], f"{preset.name}_baseline", train_n, seed,
    )


def current_model(spark: SparkSession, data_dir: str, preset: mdl.Preset = mdl.CHANGE) -> tuple[PipelineModel, str]:
    """The newest saved model of the preset for this data, loaded once; trained first if absent."""
    path = ts_store.latest_model_path(spark, data_dir, EXPERIMENTS[preset.name])
    if path is None:
        result, _ = train_run(spark, data_dir, preset)
        path = result["model_path"]
    return mdl.load(path), path


def _run_frame(spark: SparkSession, result: dict) -> DataFrame:
    return spark.createDataFrame(
        [(result["run_id"], int(result["train_rows"]), int(result["test_rows"]), result["rmse"], result["mae"], result["r2"], result["model_path"])],
        "run_id string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, model_path string",
    )


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaled change forest on the training side, score the test side on price, save and log."""
    result, _ = train_run(spark, data_dir, mdl.CHANGE)
    return _run_frame(spark, result)


def train_on_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Train, test and save the change forest on bar files alone (see :func:`read_bar_csv` for ``path``).

    One row: lines read, valid bars, rows on either side of the split, price errors on the
    test side and the model's folder.  Raises an error before fitting if the files have no
    feature rows or a side of the split is empty.
    """
    typed = lines.typed_lines(lines.with_series(read_bar_csv(spark, path), "bars"))
    typed = materialize(typed.select("series", "ts", *lines.PRICE_COLUMNS, "valid"))
    counts = typed.agg(F.count("*").alias("n_lines"), F.count_if("valid").alias("n_bars")).first()
    name = path if isinstance(path, str) else " ".join(path)
    result, _ = train_run(spark, name, bars=typed.where("valid").drop("valid"))
    return _run_frame(spark, result).drop("run_id").select(F.lit(counts["n_lines"]).cast("long").alias("n_lines"), F.lit(counts["n_bars"]).cast("long").alias("n_bars"), "*")


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar feed as CSV files and train on these files alone."""
    path = fresh_area(spark, "bar-csv", data_dir)
    write_bar_csv(bar_jobs.raw_lines(spark, data_dir).select("series", *lines.RAW_CELLS), path)
    return train_on_csv(spark, path)


def train_evaluate_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level preset: forest on lagged levels and moving averages, predicting the next close."""
    result, _ = train_run(spark, data_dir, mdl.LEVEL)
    return _run_frame(spark, result)


def training_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking records of one training run, read back from the run tables as key-value rows."""
    result, _ = train_run(spark, data_dir, mdl.CHANGE)
    run_id = result["run_id"]
    params = ts_store.read_records(spark, data_dir, "run_params").where(F.col("run_id") == run_id)
    metrics = ts_store.read_records(spark, data_dir, "run_metrics").where(F.col("run_id") == run_id)
    count_keys = F.col("key").isin("train_rows", "test_rows")
    metric_text = F.when(count_keys, F.col("value").cast("bigint").cast("string")).otherwise(F.col("value").cast("string"))
    return params.select("run_id", F.lit("param").alias("kind"), "key", "value").unionByName(
        metrics.select("run_id", F.lit("metric").alias("kind"), "key", metric_text.alias("value"))
    )


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = current_model(spark, data_dir)
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), DEFAULT_FRACTION)
    return mdl.score(model, rows, mdl.CHANGE).withColumn("split", split.split_label(cut))


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the current change model: predicted change and price."""
    return _scored_rows(spark, data_dir).select(
        "series", "pos", "ts", "close", "split", "prediction", F.col("forecast").alias("final_prediction")
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model's price forecast per series and side, and over all rows."""
    # Both tables of errors read the forecasts, and walking the trees costs far more than keeping them.
    scored = materialize(_scored_rows(spark, data_dir).select("series", "split", "label_original", "forecast"))
    per = metric_table(scored, keys=["series", "split"])
    overall = metric_table(scored).select(
        F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("split"), "*"
    )
    return per.unionByName(overall).select("series", "split", "n_rows", "rmse", "mae", "r2")


def model_error_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the current model's price forecast per series and day on the test side."""
    scored = _scored_rows(spark, data_dir).where(F.col("split") == "test")
    per_day = metric_table(scored, keys=["series", F.to_date("ts").alias("day")])
    return per_day.select("series", "day", "n_rows", "rmse", "mae")


def latest_forecast(spark: SparkSession, data_dir: str, pair_mode: bool = False) -> DataFrame:
    """Per series with two bars or more: the close forecast after its true last bar.

    The last bar's features use its real moving averages.  With ``pair_mode`` they
    are computed as a served request would be, from the last two bars alone
    (both moving-average distances 0.0), for comparison with the service.
    """
    model, _ = current_model(spark, data_dir)
    last = last_bar_windows(bar_jobs.bars(spark, data_dir))
    if pair_mode:
        last = last.withColumns({"diff_ma_5": F.lit(0.0), "diff_ma_10": F.lit(0.0)})
    scored = mdl.score(model, last, mdl.CHANGE)
    return scored.select("series", "ts", "close", F.col("forecast").alias("predicted_next_close"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-decrease importance of each change feature in the current forest."""
    model, _ = current_model(spark, data_dir)
    return spark.createDataFrame(mdl.forest_importances(model), "feature string, idx int, importance double")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of the saved forest as rows: tree, node, split and leaf value."""
    _, path = current_model(spark, data_dir)
    return mdl.saved_nodes(spark, path)


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side predictions of a newly fitted model before saving and after loading it back."""
    result, model = train_run(spark, data_dir)
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), DEFAULT_FRACTION)
    test = rows.where(in_range(cut, None))
    reloaded = mdl.load(result["model_path"])
    before = mdl.score(model, test).select("series", "pos", F.col("prediction").alias("before"))
    after = mdl.score(reloaded, test).select("series", "pos", F.col("prediction").alias("after"))
    return before.join(after, ["series", "pos"]).withColumn("equal", F.col("before").eqNullSafe(F.col("after")))


COMPARED = {
    "random_forest": mdl.CHANGE,
    "linear_regression": mdl.Preset("change", tuple(CHANGE_FEATURES), "label", "linear_regression", {"reg_param": 0.0, "elastic_net_param": 0.0}),
    "gbt": mdl.Preset("change", tuple(CHANGE_FEATURES), "label", "gbt", {"max_iter": 50, "max_depth": 5, "step_size": 0.1}),
}


def fit_compared(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> tuple[dict[str, dict], DataFrame]:
    """Fit and log each model of ``COMPARED`` on one split; the runs by model type, and the test rows."""
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    train_n, _ = split.split_counts(rows, cut)
    train, test = rows.where(in_range(None, cut)), rows.where(in_range(cut, None))

    def one(item):
        name, preset = item
        result, _ = fit_and_log(spark, data_dir, train, test, preset, fraction, "model-compare", name, train_n)
        return name, result

    with ThreadPoolExecutor(fits_at_once(train_n)) as pool:
        return dict(pool.map(one, COMPARED.items())), test


def compare_models(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Forest, linear regression, boosted trees and no-change on one split; each fit logged as a run."""
    runs, test = fit_compared(spark, data_dir, fraction)
    out = [(name, int(r["test_rows"]), r["rmse"], r["mae"], r["r2"]) for name, r in runs.items()]
    naive = naive_errors(test)
    out.append(("naive", int(naive["n"]), naive["rmse"], naive["mae"], naive["r2"]))
    return spark.createDataFrame(out, "model string, test_rows bigint, rmse double, mae double, r2 double")


def _widened(preset: mdl.Preset) -> mdl.Preset:
    return replace(preset, features=(*preset.features, *clean.INDICATOR_FEATURES))


#: What training on clean bars is judged by: today's forest, and two models that also know the indicators.
IMPROVED = {"baseline": mdl.CHANGE, "random_forest": _widened(COMPARED["random_forest"]), "gbt": _widened(COMPARED["gbt"])}


def train_improved(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Train on clean bars with chart indicators, and compare with the forest trained on the bars as sent.

    All models are fitted up to one cutoff and judged on the clean rows after it, beside a
    forecast of no change.  Each fit is logged as a run; the best model alone is saved.  A
    model without training rows, or a test side without rows, raises an error before fitting.
    """
    bars = materialize(clean.clean_bars(dedupe.dedupe_bars(bar_jobs.raw_lines(spark, data_dir))))
    columns = ["series", "pos", "ts", "close", *CHANGE_FEATURES, *clean.INDICATOR_FEATURES, "label_original", "label"]
    rows = materialize(clean.indicator_rows(bars).select(*columns))
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    clean_n, _ = split.split_counts(rows, cut)
    train, test = rows.where(in_range(None, cut)), rows.where(in_range(cut, None))
    as_sent = model_rows(spark, data_dir).where(in_range(None, cut))
    sent_n = as_sent.count()
    if not sent_n:
        raise ValueError("the bars as sent have no feature rows before the cutoff")

    def one(name: str):
        started = datetime.now()
        model = mdl.fit(as_sent if name == "baseline" else train, IMPROVED[name])
        return started, model, evaluate(model, test, IMPROVED[name])

    with ThreadPoolExecutor(fits_at_once(max(sent_n, clean_n))) as pool:
        fitted = dict(zip(IMPROVED, pool.map(one, IMPROVED)))
    best = min(fitted, key=lambda name: fitted[name][2]["rmse"])
    out = []
    for name, (started, model, errors) in fitted.items():
        run_id, train_n = ts_store.new_run_id(), sent_n if name == "baseline" else clean_n
        path = mdl.save(model, ts_store.model_dir(spark, data_dir, run_id)) if name == best else None
        found = [errors[c] for c in ("n", "rmse", "mae", "r2")]
        metrics = dict(zip(("train_rows", "test_rows", "rmse", "mae", "r2"), (train_n, *found)))
        ts_store.log_run(spark, data_dir, run_id, "improved", name, started, run_params(IMPROVED[name], fraction), metrics, path)
        out.append((name, train_n, *found, name == best))
    out.append(("naive", None, *naive_errors(test).values(), False))
    return spark.createDataFrame(out, "model string, train_rows long, test_rows long, rmse double, mae double, r2 double, chosen boolean")


def walk_forward_backtest(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Refit on an expanding window and score each following period; one row per fold."""
    rows = model_rows(spark, data_dir)
    b = split.time_bounds(rows)
    ends = [int(b.min_s + (0.5 + 0.1 * i) * (b.max_s - b.min_s)) for i in range(folds + 1)]
    counts = rows.agg(
        *[F.count_if(in_range(None, ends[i])).alias(f"tr{i}") for i in range(folds)],
        *[F.count_if(in_range(ends[i], ends[i + 1])).alias(f"te{i}") for i in range(folds)],
    ).first()
    out = []
    for i in range(folds):
        train, test = rows.where(in_range(None, ends[i])), rows.where(in_range(ends[i], ends[i + 1]))
        tr, te = int(counts[f"tr{i}"]), int(counts[f"te{i}"])
        m = {"rmse": None, "mae": None, "r2": None}
        if tr > 0 and te > 0:
            result, _ = fit_and_log(
                spark, data_dir, train, test, mdl.CHANGE, 0.5 + 0.1 * i, "walk-forward", f"fold_{i}", tr, save_model=False
            )
            m = result
        naive = naive_errors(test)["rmse"] if te > 0 else None
        out.append((i, ends[i], tr, te, m["rmse"], m["mae"], m["r2"], naive))
    df = spark.createDataFrame(
        out, "fold int, end_s bigint, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, naive_rmse double"
    )
    return df.select("fold", from_wall_seconds("end_s").alias("train_end"), *df.columns[2:])


def hyperparameter_search(
    spark: SparkSession, data_dir: str, num_trees=(20, 50, 100), max_depth=(6, 8, 10), fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Grid-search forest size and depth on a validation period carved from the training side."""
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    train_n, _ = split.split_counts(rows, cut)
    train, test = rows.where(in_range(None, cut)), rows.where(in_range(cut, None))
    inner = split.cutoff_seconds(split.time_bounds(train), fraction)
    fit_n, _ = split.split_counts(train, inner)
    fit_rows, val = train.where(in_range(None, inner)), train.where(in_range(inner, None))
    grid = [(t, d) for t in num_trees for d in max_depth]

    def one(point):
        t, d = point
        preset = mdl.CHANGE.with_settings(num_trees=t, max_depth=d)
        result, _ = fit_and_log(spark, data_dir, fit_rows, val, preset, fraction, "hyperparameter-search", f"trees_{t}_depth_{d}", fit_n, save_model=False)
        return (t, d, result["rmse"])

    with ThreadPoolExecutor(fits_at_once(fit_n)) as pool:
        scores = list(pool.map(one, grid))
    best = min(scores, key=lambda s: (float("inf") if s[2] is None else s[2], s[0], s[1]))
    chosen = mdl.CHANGE.with_settings(num_trees=best[0], max_depth=best[1])
    result, _ = fit_and_log(spark, data_dir, train, test, chosen, fraction, "hyperparameter-search", "chosen", train_n)
    out = [(t, d, r, (t, d) == best[:2], result["rmse"] if (t, d) == best[:2] else None) for t, d, r in scores]
    return spark.createDataFrame(out, "num_trees int, max_depth int, val_rmse double, chosen boolean, test_rmse double")


def per_series_models(spark: SparkSession, data_dir: str, min_train_rows: int = 20, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """One change forest per series, scaled by that series' training deviations, scored on its test rows.

    Each fit is a distributed job over one series' rows; the driver only holds
    the list of qualifying series.  The rows are stored once with a folder per
    series, so each fit reads its own series and not the whole table.
    """
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    per = rows.groupBy("series").agg(
        F.count_if(in_range(None, cut)).alias("train_rows"), F.count_if(in_range(cut, None)).alias("test_rows")
    )
    eligible = per.where((F.col("train_rows") >= min_train_rows) & (F.col("test_rows") >= 1)).collect()
    stored = series_folders(rows, fresh_area(spark, "series-rows", data_dir)) if eligible else rows

    def one(r):
        s = stored.where(F.col("series") == r["series"])
        result, _ = fit_and_log(
            spark, data_dir, s.where(in_range(None, cut)), s.where(in_range(cut, None)), mdl.CHANGE, fraction,
            "per-series", f"series_{r['series']}", int(r["train_rows"]),
        )
        return (r["series"], int(r["train_rows"]), int(result["test_rows"]), result["rmse"], result["mae"], result["r2"])

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        out = list(pool.map(one, eligible))
    return spark.createDataFrame(out, "series string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double")


def nightly_retrain(spark: SparkSession, data_dir: str, nights: int = 3) -> DataFrame:
    """Replay the last ``nights`` nightly retrains over the feature rows.

    Each night trains a candidate on every row up to that day's close and
    scores it on the next trading day's rows.  The serving model starts as the
    newest finished run of the ``nightly-retrain`` experiment in the run
    records, judged by its logged RMSE; a model promoted here is judged on the
    same next-day rows as the candidate.  A candidate is promoted only if its
    RMSE is lower.  Every attempt is logged as a run.
    """
    from barcast.operators import tracking
    from barcast.sources.tables import read_table

    rows = model_rows(spark, data_dir)
    day_s = F.floor(wall_seconds("ts") / 86_400)
    days = [r["d"] for r in rows.select(day_s.alias("d")).distinct().orderBy(F.col("d").desc()).limit(nights + 1).collect()]
    days = sorted(days)
    runs = read_table(spark, data_dir, "runs")
    latest = tracking.latest_metric_values(read_table(spark, data_dir, "run_metrics"))
    serving = (
        runs.where((F.col("experiment") == "nightly-retrain") & (F.col("status") == "FINISHED"))
        .join(latest.where(F.col("key") == "rmse").select("run_id", F.col("value").alias("rmse")), "run_id")
        .orderBy(F.col("started_at").desc())
        .first()
    )
    champion_id = serving["run_id"] if serving else None
    champion_rmse_logged = serving["rmse"] if serving else None
    champion_model = None
    out = []
    for night, next_day in zip(days[:-1], days[1:]):
        close_s = (night + 1) * 86_400
        train = rows.where(wall_seconds("ts") < close_s)
        evaluation = rows.where((day_s == next_day))
        train_n = train.count()
        result, candidate = fit_and_log(
            spark, data_dir, train, evaluation, mdl.CHANGE, 1.0, "nightly-retrain", f"night_{night}", train_n
        )
        if champion_model is not None:
            champion_rmse = evaluate(champion_model, evaluation, mdl.CHANGE)["rmse"]
        else:
            champion_rmse = champion_rmse_logged
        promoted = result["rmse"] is not None and (champion_rmse is None or result["rmse"] < champion_rmse)
        out.append((night * 86_400, result["run_id"], train_n, int(result["test_rows"]), result["rmse"], champion_id, champion_rmse, promoted))
        if promoted:
            champion_id, champion_model = result["run_id"], candidate
    df = spark.createDataFrame(
        out,
        "night_s bigint, run_id string, train_rows bigint, eval_rows bigint, candidate_rmse double, "
        "serving_run_id string, serving_rmse double, promoted boolean",
    )
    return df.select(F.to_date(from_wall_seconds("night_s")).alias("night"), *df.columns[1:])


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every prediction request with the next close from the current model, or an error code."""
    from barcast.sources.tables import read_table
    from barcast.streaming.serving import score_requests as answer

    model, _ = current_model(spark, data_dir)
    return answer(read_table(spark, data_dir, "predict_requests", spread=True), model).drop("body")


def train_direction(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Learn whether the next close rises, falls or stays, rare directions weighted up, and judge it for each.

    The forest has the settings and features of the change preset.  It is saved and logged
    as a run; a side of the split without rows raises an error before fitting.
    """
    started, rows = datetime.now(), model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    train_n, test_n = split.split_counts(rows, cut)
    train, test = rows.where(in_range(None, cut)), rows.where(in_range(cut, None))
    weights = direction.class_weights(train)
    run_id = ts_store.new_run_id()
    model = direction.fit_direction(train, mdl.CHANGE, weights)
    path = mdl.save(model, ts_store.model_dir(spark, data_dir, run_id))
    found = direction.judge_directions(model, test)
    metrics = {f"{name}_{d}": found[d][name] for d in direction.DIRECTIONS for name in ("precision", "recall")}
    params = run_params(mdl.CHANGE, fraction) | {"model_type": "random_forest_classifier"}
    ts_store.log_run(spark, data_dir, run_id, "direction", "direction_forest", started, params, {"train_rows": train_n, "test_rows": test_n, **metrics}, path)
    out = [(d, *weights[d], *found[d].values()) for d in direction.DIRECTIONS]
    return spark.createDataFrame(out, "direction string, train_rows long, weight double, test_rows long, predicted_rows long, precision double, recall double")


def forecast_intervals(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Price forecasts of the later rows, each with a range that should hold the next close nine times in ten.

    The time before the test period is split again: the model is fitted on the earlier part,
    and its errors on the later one, the calibration rows, set the ranges.  The widths are
    saved in the model's folder.  An empty part raises an error before fitting.
    """
    rows = model_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    split.split_counts(rows, cut)
    before = rows.where(in_range(None, cut))
    inner = split.cutoff_seconds(split.time_bounds(before), fraction)
    train_n, _ = split.split_counts(before, inner)
    result, model = fit_and_log(
        spark, data_dir, before.where(in_range(None, inner)), rows.where(in_range(cut, None)), mdl.CHANGE, fraction, "intervals", "interval_forest", train_n
    )
    period = F.when(wall_seconds("ts") > cut, "test").otherwise("calibration").alias("period")
    scored = mdl.score(model, rows.where(in_range(inner, None))).select("series", "pos", "ts", period, "close", "label_original", "forecast")
    path = f"{result['model_path']}/widths"
    intervals.interval_widths(scored.where("period = 'calibration'")).write.parquet(path)
    return intervals.apply_widths(scored, spark.read.parquet(path))


def forecast_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature pushed the predicted change of every feature row up or down."""
    model, path = current_model(spark, data_dir)
    nodes = mdl.saved_nodes(spark, path).collect()
    return reasons.prediction_shares(model, nodes, model_rows(spark, data_dir), ["series", "pos", "ts"])


def index_forecast(spark: SparkSession, data_dir: str, series: str = BROAD_INDEX) -> DataFrame:
    """The next close of one series, asked for as a caller of the service does: by its last two bars alone."""
    from barcast.sources.rows import request_rows
    from barcast.streaming.serving import score_requests as answer

    model, _ = current_model(spark, data_dir)
    newest = latest_bars(bar_jobs.bars(spark, data_dir).where(F.col("series") == series)).orderBy("rank").collect()  # two rows at most
    current, previous = ([{c: r[c] for c in lines.PRICE_COLUMNS if r[c] is not None} for r in newest] + [{}, {}])[:2]
    requests = request_rows(spark, [(series, current, previous)] if newest else [])
    return answer(requests, model).select(F.col("request_id").alias("series"), "predicted_next_close", "error")


def promote_best(spark: SparkSession, data_dir: str) -> ts_store.Promotion:
    """Fit the competing models and promote the one with the lowest test error, the first of equal ones."""
    runs, _ = fit_compared(spark, data_dir)
    name = min(runs, key=lambda n: float("inf") if runs[n]["rmse"] is None else runs[n]["rmse"])
    return ts_store.promote(spark, data_dir, runs[name]["run_id"], name, runs[name]["model_path"])


def promote_and_serve(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Answer every prediction request with the promoted model, named on each row.

    If no model was promoted for this data yet, or with ``retrain``, competing models are
    fitted first and the best one is promoted.  Later calls, from any session that shares the
    checkpoint folder, serve the recorded model without training.
    """
    from barcast.sources.tables import read_table
    from barcast.streaming.serving import score_requests as answer

    chosen = None if retrain else ts_store.promoted(spark, data_dir)
    chosen = chosen or promote_best(spark, data_dir)
    answers = answer(read_table(spark, data_dir, "predict_requests", spread=True), mdl.load(chosen.model_path)).drop("body")
    return answers.withColumns({"model_type": F.lit(chosen.model_type), "run_id": F.lit(chosen.run_id)})
