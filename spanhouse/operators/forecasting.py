"""Use historical extracts to predict which periods are still open and forecast daily row counts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanhouse.functions.clock import calendar_day
from spanhouse.functions.comparison import all_not_null
from spanhouse.functions.literals import create_local_df, long_array
from spanhouse.operators.batches import batch_numbers
from spanhouse.operators.history import SnapshotSpec
from spanhouse.operators.skew import salted_join
from spanhouse.session import materialize
from spanhouse.spec import END

_FEATURES = ("_silence", "_is_latest", "_latest_silence", "_lag", "_in_last_batch")

# Examples are aggregated into bins of this width, so fitting cost is independent of their count.
_FEATURE_BIN_WIDTH = 0.25
_L2_PENALTY = 1e-3

# Two synthetic periods are added to every training set so the model can be fitted even with one
# class or no examples: one just observed, which tends to be extended, and one inactive for a year.
# Each row holds the features, label and weight.
_PRIOR_EXAMPLES = (
    (0, 1, 0, 0, 1, 1, 0.7),
    (0, 1, 0, 0, 1, 0, 0.3),
    (6, 1, 6, 0, 0, 1, 0.1),
    (6, 1, 6, 0, 0, 0, 0.9),
)

# The as-of date is this quantile of period end dates, so a few mistyped years cannot skew it.
_PRESENT_QUANTILE = 0.99

_NEWEST_DAY_WEIGHT = 1024


def score_open_periods(
    snapshots: DataFrame, spec: SnapshotSpec, batch_col: str, num_train_batches: int = 4
) -> DataFrame:
    """Predict the probability that the last batch extends each previously known period.

    A logistic regression is trained on outcomes from the preceding ``num_train_batches`` batches.
    ``score`` uses no data from the last batch; ``grew`` is the actual outcome in that batch.
    A prior with the weight of two periods biases the score to decrease with a period's age.
    """
    batch_ids = batch_numbers(snapshots, batch_col) or [0]
    prev_batch = dict(zip(batch_ids[1:], batch_ids))
    cutoffs = {
        cutoff: prev_batch[cutoff] for cutoff in batch_ids[1:][-num_train_batches - 1 :]
    }
    periods = _periods_at_cutoffs(snapshots, spec, batch_col, cutoffs)
    examples = _add_features(periods, spec)
    probability = _fit_growth_probability(
        examples.filter(F.col("_cut") < batch_ids[-1])
    )
    holdout_df = examples.filter(F.col("_cut") == batch_ids[-1])
    return holdout_df.select(
        spec.entity, *spec.state, END, "grew", probability.alias("score")
    )


def forecast_daily_rows(
    df: DataFrame,
    group_col: str,
    time_col: str,
    train_start: date,
    train_end: date,
    forecast_end: date,
    half_life_days: int = 182,
) -> DataFrame:
    """Return ``expected_rows`` and ``actual_rows`` per group and ``day`` after the training period.

    The forecast is the weighted median count for the same weekday, including days with no rows.
    Weights halve every ``half_life_days`` so the forecast tracks growth. The median minimizes
    absolute error and is robust to a single-day spike. It represents a typical day, so it is 0
    for a group that has no rows on most days.
    """
    start, cutoff, horizon = map(calendar_day, (train_start, train_end, forecast_end))
    day = F.col("day")
    is_train = F.col("day") <= cutoff
    counts = (
        df.select(group_col, F.col(time_col).cast("date").alias("day"))
        .filter(day.between(start, horizon))
        .groupBy(group_col, "day")
        .count()
    )
    # collect_list is bounded: each group has at most one entry per training or forecast day.
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
        "_by_day"
    )
    groups = (
        counts.groupBy(group_col)
        .agg(by_day, F.max(is_train).alias("_seen"))
        .filter("_seen")
    )
    daily = groups.withColumn("day", F.explode(F.sequence(start, horizon))).select(
        group_col,
        "day",
        F.zeroifnull(F.try_element_at("_by_day", day)).alias("actual_rows"),
    )
    decay = F.pow(0.5, F.datediff(cutoff, day) / half_life_days)
    weight = F.when(is_train, F.ceil(decay * _NEWEST_DAY_WEIGHT)).otherwise(0)
    weekday_window = Window.partitionBy(group_col, F.dayofweek(day))
    expected = F.percentile("actual_rows", 0.5, weight).over(weekday_window)
    return daily.withColumn("expected_rows", expected).filter(~is_train)


def _periods_at_cutoffs(
    snapshots: DataFrame, spec: SnapshotSpec, batch_col: str, cutoffs: dict[int, int]
) -> DataFrame:
    """Build the periods known before each cutoff. ``cutoffs`` maps a batch to its predecessor."""
    cutoff, time = F.col("_cut"), F.col(spec.time)
    cutoff_pairs = F.explode(
        F.map_from_arrays(long_array(cutoffs), long_array(cutoffs.values()))
    )
    end = F.max(F.when(F.col(batch_col) < cutoff, time))
    periods = (
        snapshots.filter(all_not_null(spec.entity, spec.time))
        .select("*", cutoff_pairs.alias("_cut", "_batch_before"))
        .groupBy("_cut", spec.entity, *spec.state)
        .agg(
            end.alias(END),
            F.coalesce(
                F.max(F.when(F.col(batch_col) == cutoff, time)) > end, F.lit(False)
            ).alias("grew"),
            F.max(F.col(batch_col) == F.col("_batch_before"))
            .cast("double")
            .alias("_in_last_batch"),
        )
    )
    return materialize(periods.filter(all_not_null(END)))


def _add_features(periods: DataFrame, spec: SnapshotSpec) -> DataFrame:
    last_day = F.unix_date(F.col(END).cast("date"))
    quantiles = periods.groupBy("_cut").agg(
        F.ceil(F.percentile(last_day, _PRESENT_QUANTILE))
    )
    as_of_days = dict(quantiles.collect())
    as_of = F.map_from_arrays(long_array(as_of_days), long_array(as_of_days.values()))[
        F.col("_cut")
    ]
    join_keys = ["_cut", spec.entity]
    entity_ends = periods.groupBy(*join_keys).agg(F.max(END).alias("_entity_end"))
    log_inactive_days = F.log1p(F.greatest(as_of - last_day, F.lit(0)))
    is_latest = (F.col(END) == F.col("_entity_end")).cast("double")
    return salted_join(periods, entity_ends, join_keys).withColumns(
        {
            "_silence": log_inactive_days,
            "_is_latest": is_latest,
            "_latest_silence": is_latest * log_inactive_days,
            "_lag": F.log1p(
                F.datediff(F.col("_entity_end").cast("date"), F.col(END).cast("date"))
            ),
        }
    )


def _fit_growth_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the probability of ``grew`` as a column expression."""
    binned = (
        (F.round(F.col(n) / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH).alias(n)
        for n in _FEATURES
    )
    bin_counts = examples.groupBy(
        *binned, F.col("grew").cast("double").alias("label")
    ).count()
    schema = ", ".join(f"{name} double" for name in bin_counts.columns)
    bin_counts = bin_counts.union(
        create_local_df(examples.sparkSession, _PRIOR_EXAMPLES, schema)
    )
    # There are at most a few thousand bins. A single sorted partition makes the fit deterministic.
    train_df = materialize(
        bin_counts.repartition(1).sortWithinPartitions(*bin_counts.columns)
    )
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(weightCol="count", regParam=_L2_PENALTY).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
