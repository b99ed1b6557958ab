"""Runnable jobs over a data folder holding the demand tables.

Each job takes a SparkSession and the folder that holds ``desi_records``
(raw demand history), ``desi_actuals`` (the demand that followed the history)
and ``transfer_hubs`` (hub master data) as Parquet tables, and returns a
DataFrame. Jobs that publish a result (the clean history and the forecasts)
write it to the session's shared output folder or to the ``output`` given,
replacing earlier output, and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.columns import DAY, DEMAND, FORECAST, ROUTE, WARMUP_DAYS
from routecast.functions.calendar import SpecialDays
from routecast.operators import additive, champion, diagnosis, hub_matching, level_shifts, look_alikes, metrics, network
from routecast.operators import nowcast, panel, quality, quantiles, rare_demand, reconcile, recursive
from routecast.operators import baseline as base
from routecast.operators import features as feat
from routecast.operators import model as mdl
from routecast.sources.history import bound_first, clean_history, read_table
from routecast.sources.storage import (
    latest_version,
    lineage_cut,
    new_version,
    output_path,
    read_published,
    shared_dir,
    table_path,
    write_and_read,
)
from routecast.session import ship_library
from routecast.streaming import ingest, tracking

HISTORY = "desi_records"
ACTUALS = "desi_actuals"
HUBS = "transfer_hubs"
LINES = "hub_lines"

BASELINE_HORIZON = 31
BOOSTED_HORIZON = 30
# 28 warm-up days, at least one training day and the 7-day holdout.
MIN_BOOSTED_DAYS = 36
TARGET_WEEK = ("2026-05-11", "2026-05-17")
# Holidays and campaigns inside the history of 2024 to 2026.
HISTORY_SPECIAL_DAYS = SpecialDays(
    movable_holidays=(
        ("2025-03-29", "2025-04-01"), ("2025-06-05", "2025-06-09"), ("2026-03-19", "2026-03-22"), ("2026-05-26", "2026-05-30"),
    ),
    campaigns=(("2025-11-08", "2025-11-14"), ("2025-11-23", "2025-11-30")),
)
# Version of the stream queries' shape; a new shape starts new checkpoints
# instead of resuming state written by an incompatible one.
STREAM_LAYOUT = 3


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean demand history of a data folder."""
    return clean_history(_raw(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-day totals, materialised once in the shared checkpoint folder.

    The raw history is scanned a single time; the date bounds, route
    statistics and series all read the small materialised totals instead of
    rescanning the raw table for each branch of the plan.
    """
    return lineage_cut(panel.route_day_totals(history(spark, data_dir)))


def _publish(df: DataFrame, name: str, data_dir: str, output: str | None, order_by=None) -> DataFrame:
    """Publish a job's result at ``output``, or at the place kept for it in the shared folder."""
    return write_and_read(df, output or output_path(df.sparkSession, name, data_dir), order_by=order_by)


def _totals_and_bounds(spark: SparkSession, data_dir: str):
    totals = _totals(spark, data_dir)
    return totals, panel.date_bounds(totals)


def _series(spark: SparkSession, data_dir: str):
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return panel.route_series(totals, bounds)


# ---------------------------------------------------------------- history


def history_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the raw history and publish it as the clean history table."""
    return _publish(history(spark, data_dir), "clean_history", data_dir, output)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total demand and record count per route and dated day."""
    return panel.daily_demand(_totals(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last history day and the number of calendar days between.

    One global aggregate over the dates of the history; nothing is grouped.
    """
    return panel.date_bounds(history(spark, data_dir))


def history_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of the history with its index."""
    return panel.history_calendar(date_bounds(spark, data_dir))


def horizon_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 days after the history."""
    return panel.horizon_calendar(date_bounds(spark, data_dir), BASELINE_HORIZON)


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed route with record count, active days, first/last day, total."""
    return panel.route_catalog(_totals(spark, data_dir))


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route on every calendar day, zero-filled."""
    return panel.dense_panel(_series(spark, data_dir)).select(*ROUTE, DAY, DEMAND)


def route_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 28 calendar days of every route."""
    return panel.route_tail(_series(spark, data_dir), 28)


def route_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense series of the busiest route."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    chosen = panel.busiest_route(panel.route_catalog(totals))
    return panel.route_slice(panel.route_series(totals, bounds), chosen)


def dormant_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes silent in the last 28 history days that still get a forecast."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return panel.dormant_routes(totals, bounds, 28)


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route paired with every day of the 31-day horizon."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return panel.forecast_grid(panel.routes(totals), panel.horizon_calendar(bounds, BASELINE_HORIZON))


# ---------------------------------------------------------------- baseline statistics


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return base.route_statistics(totals, bounds)


def overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily demand of every route over the whole calendar."""
    return base.overall_mean(_stats(spark, data_dir))


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily demand of every route over the last 28 calendar days."""
    return base.recent_mean(_stats(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per route and weekday."""
    return base.weekday_profile(_stats(spark, data_dir))


def weekday_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clamped weekday multipliers of the baseline."""
    return base.weekday_factors(_stats(spark, data_dir))


def base_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent, overall and blended level of every route."""
    return base.base_levels(_stats(spark, data_dir))


# ---------------------------------------------------------------- baseline forecast


def compute_baseline_forecast(
    spark: SparkSession, data_dir: str, horizon: int = BASELINE_HORIZON
) -> DataFrame:
    """The baseline forecast, unwritten and unordered."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return base.baseline_forecast(totals, bounds, horizon)


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = BASELINE_HORIZON,
    headers: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the baseline forecast, ordered by day, origin, destination.

    ``headers`` names the four published columns, for example
    :data:`routecast.operators.panel.NATIVE_FORECAST_HEADERS`.
    """
    forecast = panel.forecast_layout(compute_baseline_forecast(spark, data_dir, horizon), headers)
    origin, destination, day, _ = forecast.columns
    return _publish(forecast, "baseline_forecast", data_dir, output, [f"`{c}`" for c in (day, origin, destination)])


def target_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forecast for the planning week 11-17 May 2026."""
    return panel.forecast_window(compute_baseline_forecast(spark, data_dir), *TARGET_WEEK)


def append_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """History followed by the baseline forecast, one continuous series per route."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    dense = panel.dense_panel(panel.route_series(totals, bounds))
    forecast = base.baseline_forecast(totals, bounds, BASELINE_HORIZON)
    return panel.append_forecast(dense, forecast, FORECAST)


def forecast_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast rows above twice their route's largest daily demand of the last 28 days."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    forecast = base.baseline_forecast(totals, bounds, BASELINE_HORIZON)
    return base.forecast_peaks(forecast, base.recent_peaks(totals, bounds))


def origin_hub_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total baseline forecast leaving each origin hub per day."""
    forecast = compute_baseline_forecast(spark, data_dir)
    return forecast.groupBy("origin", DAY).agg(
        F.sum(FORECAST).alias("total_forecast"), F.count(F.lit(1)).alias("routes")
    )


def baseline_forecast_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forecast after keeping one row per exported record."""
    raw = _raw(spark, data_dir)
    # Only the four bound columns and the record key travel through the de-duplicating shuffle.
    raw = quality.one_row_per_record(raw.select(*raw.columns[:4], quality.RECORD_KEY))
    totals = lineage_cut(panel.route_day_totals(clean_history(raw)))
    return base.baseline_forecast(totals, panel.date_bounds(totals), BASELINE_HORIZON)


# ---------------------------------------------------------------- data quality


def _raw(spark: SparkSession, data_dir: str, table: str = HISTORY) -> DataFrame:
    raw = read_table(spark, table_path(data_dir, table))
    return bound_first(raw) if table in (HISTORY, ACTUALS) else raw


def history_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw history."""
    return quality.quality_counts(_raw(spark, data_dir))


def history_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Defective records with their reason, published apart from the clean history."""
    return _publish(quality.quarantine(_raw(spark, data_dir)), "history_quarantine", data_dir, output)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records exported more than once, with their number of copies."""
    return quality.duplicate_records(_raw(spark, data_dir))


def hub_directory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hub texts that match no hub name or code of the master data."""
    return quality.unknown_hubs(_raw(spark, data_dir), _raw(spark, data_dir, HUBS))


def hub_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw hub spelling with its cleaned text, master hub and use count."""
    return quality.hub_name_variants(_raw(spark, data_dir), _raw(spark, data_dir, HUBS))


# ---------------------------------------------------------------- features


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand 7, 14, 21 and 28 days earlier on every dense route-day."""
    return feat.lag_features(_series(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand of the previous 7 and 14 days on every dense route-day."""
    return feat.rolling_means(_series(spark, data_dir))


def previous_day_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the previous day on every dense route-day."""
    return feat.previous_day_lag(_series(spark, data_dir))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the previous 7 days on every dense route-day."""
    return feat.rolling_std(_series(spark, data_dir), 7)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every history day."""
    return feat.calendar_features(history_calendar(spark, data_dir).select(DAY))


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of the 30 days after the history."""
    return feat.calendar_features(panel.horizon_calendar(date_bounds(spark, data_dir), BOOSTED_HORIZON).select(DAY))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: dense demand with its 14 features, warm-up days removed."""
    return feat.feature_table(_series(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row labelled 'train' or 'validate' (the last seven days)."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    table = feat.feature_table(panel.route_series(totals, bounds))
    return feat.holdout_split(table, bounds).select(*ROUTE, DAY, "split")


def _require_days(bounds: DataFrame, minimum: int, purpose: str) -> None:
    days = bounds.first()[panel.DAYS]
    if days is None or days < minimum:
        raise ValueError(f"{purpose} needs at least {minimum} history days; got {days}")


def _recursion_state(spark: SparkSession, data_dir: str) -> DataFrame:
    totals, bounds = _totals_and_bounds(spark, data_dir)
    # The buffer starts after the 28 warm-up days, so it needs one more day.
    _require_days(bounds, WARMUP_DAYS + 1, "the recursion buffer")
    return feat.recursion_state(panel.route_series(totals, bounds))


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and rolling-mean inputs of every route's first forecast day."""
    return feat.next_step_features(_recursion_state(spark, data_dir))


def seasonal_naive_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 30-day forecast predicting each day by the same weekday last week."""
    state = _recursion_state(spark, data_dir)
    return recursive.recursive_formula_forecast(state, recursive.lag_7_predictor, BOOSTED_HORIZON).select(
        *ROUTE, DAY, "step", FORECAST
    )


def holdout_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the same-weekday-last-week predictor."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    table = feat.holdout_split(feat.feature_table(panel.route_series(totals, bounds)), bounds)
    held = table.where(F.col("split") == "validate")
    return metrics.error_summary(
        held, DEMAND, "lag_7", count_name="rows", nonzero_name="nonzero_rows"
    ).select("rows", "nonzero_rows", "mae", "rmse", "mape", "meets_target")


# ---------------------------------------------------------------- accuracy against actuals


def _actual_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    actual_totals = panel.route_day_totals(clean_history(_raw(spark, data_dir, ACTUALS)))
    return panel.daily_demand(actual_totals).select(*ROUTE, DAY, F.col(DEMAND).alias("actual"))


def with_actuals(forecast: DataFrame, actual_daily: DataFrame) -> DataFrame:
    """Forecast rows with the demand that followed (0 where nothing shipped)."""
    return forecast.join(actual_daily, [*ROUTE, DAY], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0.0))
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error of the 31-day baseline forecast against the demand that followed."""
    scored = with_actuals(compute_baseline_forecast(spark, data_dir), _actual_daily(spark, data_dir))
    return metrics.accuracy_row(scored, "actual", FORECAST)


def baseline_route_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route error of the baseline forecast against the demand that followed."""
    scored = with_actuals(compute_baseline_forecast(spark, data_dir), _actual_daily(spark, data_dir))
    summary = metrics.error_summary(scored, "actual", FORECAST, group_by=ROUTE, nonzero_name="nonzero_days")
    return summary.select(
        *ROUTE,
        F.col("predicted_total").alias("forecast_total"),
        "actual_total",
        "mae",
        "mape",
        "nonzero_days",
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest of the baseline over the last eight weeks of history."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    forecast = base.backtest_forecast(totals, bounds, folds=8, horizon=7)
    actual = panel.daily_demand(totals).select(*ROUTE, DAY, F.col(DEMAND).alias("actual"))
    scored = with_actuals(forecast, actual)
    return metrics.error_summary(scored, "actual", FORECAST, group_by=("cutoff",)).select(
        "cutoff", "pairs", "mae", "rmse", "mape"
    )


def additive_forecast(spark: SparkSession, data_dir: str, special_days: SpecialDays = SpecialDays()) -> DataFrame:
    """Per-route additive forecast (trend, weekly, yearly, holiday) 31 days ahead."""
    # The fit runs in Python workers, which need this package.
    ship_library(spark)
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return additive.additive_forecast(panel.route_series(totals, bounds), bounds, BASELINE_HORIZON, special_days)


# ---------------------------------------------------------------- boosted model


class BoostedRun:
    """The shared parts of the boosted-model jobs over one data folder.

    The route series are checkpointed once (they feed the feature table and
    the recursion state), and the model is fitted once per distinct training
    set and kept in the shared model store. ``history`` gives route-day totals
    and bounds to use in place of the whole history.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        trees: int = mdl.TREES,
        special_days: SpecialDays = SpecialDays(),
        history: tuple[DataFrame, DataFrame] | None = None,
    ):
        self.spark, self.data_dir, self.special_days = spark, data_dir, special_days
        totals, bounds = history or _totals_and_bounds(spark, data_dir)
        self.totals = totals
        # 28 warm-up days, training days and the 7-day holdout.
        _require_days(bounds, MIN_BOOSTED_DAYS, "the boosted forecast")
        self.bounds = bounds
        self.series = lineage_cut(panel.route_series(totals, bounds))
        self.table = feat.holdout_split(feat.feature_table(self.series, special_days=special_days), bounds)
        train = self.table.where(F.col("split") == "train")
        self.model = mdl.fit_or_load(train, f"{shared_dir(spark)}/models", trees=trees)

    def holdout_scores(self) -> DataFrame:
        held = self.table.where(F.col("split") == "validate")
        scored = self.model.transform(held)
        return metrics.error_summary(scored, DEMAND, mdl.PREDICTION, count_name="validation_rows").select(
            "validation_rows", "mae", "mape"
        )

    def forecast(self, horizon: int = BOOSTED_HORIZON) -> DataFrame:
        state = feat.recursion_state(self.series)
        scorer = mdl.model_scorer(self.model)
        return recursive.recursive_forecast(state, scorer, horizon, special_days=self.special_days).select(
            *ROUTE, DAY, FORECAST
        )

    def scored_forecast(self, horizon: int = BOOSTED_HORIZON) -> DataFrame:
        """The forecast, after the scores of the holdout have been published."""
        _publish(self.holdout_scores(), "boosted_holdout_scores", self.data_dir, None)
        return self.forecast(horizon)

    def importance(self) -> DataFrame:
        return mdl.feature_importance(self.spark, self.model)


def boosted_holdout_scores(
    spark: SparkSession, data_dir: str, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """MAE and MAPE of the boosted model on the last seven feature days."""
    return BoostedRun(spark, data_dir, special_days=special_days).holdout_scores()


def feature_importance(spark: SparkSession, data_dir: str, special_days: SpecialDays = SpecialDays()) -> DataFrame:
    """Relative split-gain weight of each of the 14 model features."""
    return BoostedRun(spark, data_dir, special_days=special_days).importance()


def boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = BOOSTED_HORIZON,
    headers: Sequence[str] | None = None,
    trees: int = mdl.TREES,
    special_days: SpecialDays = SpecialDays(),
) -> DataFrame:
    """Publish the boosted forecast, ordered by origin, destination, day."""
    run = BoostedRun(spark, data_dir, trees, special_days)
    forecast = panel.forecast_layout(run.scored_forecast(horizon), headers)
    return _publish(forecast, "boosted_forecast", data_dir, output, [f"`{c}`" for c in forecast.columns[:3]])


def boosted_target_week(
    spark: SparkSession, data_dir: str, trees: int = mdl.TREES, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """The boosted forecast for the planning week 11-17 May 2026."""
    run = BoostedRun(spark, data_dir, trees, special_days)
    # The recursion need not go on after the last day of the week.
    days = (date.fromisoformat(TARGET_WEEK[1]) - run.bounds.first()[panel.LAST_DAY]).days
    return panel.forecast_window(run.scored_forecast(min(max(days, 0), BOOSTED_HORIZON)), *TARGET_WEEK)


def boosted_accuracy(
    spark: SparkSession, data_dir: str, trees: int = mdl.TREES, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """Pooled error of the 30-day boosted forecast against the demand that followed."""
    scored = with_actuals(BoostedRun(spark, data_dir, trees, special_days).scored_forecast(), _actual_daily(spark, data_dir))
    return metrics.accuracy_row(scored, "actual", FORECAST)


def method_comparison(
    spark: SparkSession, data_dir: str, trees: int = mdl.TREES, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """Baseline, boosted and actual demand side by side for the 30 shared days."""
    run = BoostedRun(spark, data_dir, trees, special_days)
    boosted = run.scored_forecast().withColumnRenamed(FORECAST, "boosted")
    baseline = base.baseline_forecast(run.totals, run.bounds, BASELINE_HORIZON).withColumnRenamed(FORECAST, "baseline")
    both = baseline.join(boosted, [*ROUTE, DAY], "inner")
    return with_actuals(both, _actual_daily(spark, data_dir)).select(*ROUTE, DAY, "baseline", "boosted", "actual")


def champion_forecast(
    spark: SparkSession, data_dir: str, trees: int = mdl.TREES, special_days: SpecialDays = SpecialDays()
) -> DataFrame:
    """Each route's 30-day forecast by whichever method forecast its latest week better from the days before."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    _require_days(bounds, MIN_BOOSTED_DAYS + champion.TRIAL_DAYS, "the trial of both methods")
    earlier = champion.before_trial(totals, bounds)
    trial = BoostedRun(spark, data_dir, trees, special_days, earlier)
    errors = lineage_cut(
        champion.trial_errors(
            totals, base.baseline_forecast(*earlier, champion.TRIAL_DAYS), trial.forecast(champion.TRIAL_DAYS)
        )
    )
    run = BoostedRun(spark, data_dir, trees, special_days, (totals, bounds))
    return champion.champion_forecast(base.baseline_forecast(totals, bounds, BOOSTED_HORIZON), run.forecast(), errors)


# ---------------------------------------------------------------- streaming


def history_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw history into the clean history and quarantine tables.

    Progress is kept under the shared folder, so running the job again over
    the same source resumes and appends nothing twice.
    """
    root = output_path(spark, f"history_load_stream_v{STREAM_LAYOUT}", data_dir)
    clean, held = f"{root}/clean_history", f"{root}/quarantine"
    ingest.ingest_history(spark, table_path(data_dir, HISTORY), clean, held, f"{root}/checkpoints")
    return spark.read.parquet(clean)


def daily_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-day totals kept continuously from the streamed history."""
    root = output_path(spark, f"daily_demand_stream_v{STREAM_LAYOUT}", data_dir)
    ingest.maintain_daily_totals(spark, table_path(data_dir, HISTORY), f"{root}/totals", f"{root}/checkpoint")
    return ingest.read_daily_totals(spark, f"{root}/totals")


def forecast_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of the baseline forecast, kept up while the actual demand streams in.

    The forecast is stored before the stream starts and stays the same when the
    job is run again, so that all days are measured against one forecast.
    """
    root = output_path(spark, "forecast_tracking_stream", data_dir)
    if latest_version(spark, f"{root}/forecast") is None:
        write_and_read(compute_baseline_forecast(spark, data_dir), f"{root}/forecast")
    forecast = read_published(spark, f"{root}/forecast")
    tracking.track_forecast(spark, table_path(data_dir, ACTUALS), forecast, f"{root}/tracking", f"{root}/checkpoint")
    return tracking.read_tracking(spark, f"{root}/tracking")


# ---------------------------------------------------------------- hub network


def regional_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast per origin region, destination region and day."""
    return network.regional_forecast_totals(compute_baseline_forecast(spark, data_dir), _raw(spark, data_dir, HUBS))


def closed_hub_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast rows for days after the origin or destination hub closed."""
    return network.closed_hub_forecasts(compute_baseline_forecast(spark, data_dir), _raw(spark, data_dir, HUBS))


def hub_opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes padded with zero days from before their later hub opened."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return network.hub_opening_gaps(totals, bounds, _raw(spark, data_dir, HUBS))


def hub_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub-days whose baseline forecast exceeds the hub's daily handling capacity."""
    forecast = compute_baseline_forecast(spark, data_dir)
    return network.hub_capacity_alerts(forecast, _raw(spark, data_dir, HUBS), _raw(spark, data_dir, LINES))


def hub_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high outbound demand around each origin's baseline forecast, from its errors of the last eight weeks."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    actual = panel.daily_demand(totals).select(*ROUTE, DAY, F.col(DEMAND).alias("actual"))
    scored = with_actuals(base.backtest_forecast(totals, bounds, folds=8, horizon=7), actual)
    return network.hub_forecast_ranges(base.baseline_forecast(totals, bounds, BASELINE_HORIZON), scored)


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, hub and region forecasts that add up, changed as little as possible."""
    return reconcile.reconciled_forecasts(*_totals_and_bounds(spark, data_dir), _raw(spark, data_dir, HUBS), BASELINE_HORIZON)


# ---------------------------------------------------------------- diagnosis


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's demand as smooth, erratic, intermittent or lumpy."""
    return diagnosis.demand_patterns(*_totals_and_bounds(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose demand is implausibly high for their route."""
    return diagnosis.demand_outliers(clean_history(_raw(spark, data_dir), keep=[quality.RECORD_KEY]))


def special_day_effects(
    spark: SparkSession, data_dir: str, special_days: SpecialDays = HISTORY_SPECIAL_DAYS
) -> DataFrame:
    """How far each holiday and campaign day moved every origin hub's demand."""
    return diagnosis.special_day_effects(*_totals_and_bounds(spark, data_dir), special_days)


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a route's demand moved to a lasting new level."""
    return level_shifts.demand_level_shifts(_series(spark, data_dir))


def look_alike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five established routes whose recent demand is most like that of each new route."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    return look_alikes.look_alike_routes(panel.route_series(totals, bounds), totals)


# ---------------------------------------------------------------- rare demand, batch sizes, late records


def _rare_demand(totals: DataFrame, bounds: DataFrame) -> DataFrame:
    patterns = diagnosis.demand_patterns(totals, bounds)
    return rare_demand.rare_demand_forecast(panel.route_series(totals, bounds), patterns, bounds, BASELINE_HORIZON)


def rare_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of routes with rare demand from its usual size and interval."""
    return _rare_demand(*_totals_and_bounds(spark, data_dir)).drop("pattern")


def rare_demand_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the rare-demand and the baseline forecast on routes with rare demand."""
    totals, bounds = _totals_and_bounds(spark, data_dir)
    forecasts = {
        "rare_demand": _rare_demand(totals, bounds), "baseline": base.baseline_forecast(totals, bounds, BASELINE_HORIZON)
    }
    return rare_demand.rare_demand_accuracy(forecasts, _actual_daily(spark, data_dir))


def running_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual and peak batch sizes of every route up to each month, from stored monthly summaries."""
    table = new_version(output_path(spark, "running_demand_quantiles", data_dir))
    quantiles.add_records(history(spark, data_dir), table)
    return quantiles.running_quantiles(quantiles.read_summaries(spark, table))


def demand_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each origin probably shipped in the last 28 days, late records included."""
    return nowcast.demand_nowcast(clean_history(_raw(spark, data_dir), keep=["loaded_at"]))


# ---------------------------------------------------------------- repair of the history


def hub_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master hub meant by each unknown hub text."""
    texts = hub_directory_check(spark, data_dir).where("hub_text <> ''").select("hub_text")
    return hub_matching.hub_name_suggestions(texts, _raw(spark, data_dir, HUBS))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its hubs, day and demand, repaired where that is possible."""
    suggestions = lineage_cut(hub_name_suggestions(spark, data_dir))
    return hub_matching.repaired_history(_raw(spark, data_dir), _raw(spark, data_dir, HUBS), suggestions)
