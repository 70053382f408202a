"""Train a model on a change log to predict which live rows are likely to be deleted."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.rows import is_deleted, quoted
from rowrelay.model import ARRIVAL_TS, CREATE, DELETE, OP, POSITION_COLUMNS
from rowrelay.operators.changes import each_position_once, keyed_only
from rowrelay.scratch import Scratch

LABEL = "deleted_later"


def build_deletion_features(
    changes: DataFrame, key: str, value_cols: Sequence[str], cutoff: date
) -> DataFrame:
    """Build one row per key live at `cutoff`, with pre-cutoff features and a post-cutoff label.

    The features are null indicators for `value_cols`, plus the key's change count, age and
    recency.
    """
    null_flags = [
        f"{quoted(name)} IS NULL AS {quoted(f'lacks_{name}')}" for name in value_cols
    ]
    events = keyed_only(changes, [key]).select(
        key,
        *POSITION_COLUMNS,
        OP,
        is_deleted().alias("deleted"),
        F.expr(f"struct({', '.join(null_flags)}) AS lacks"),
        F.datediff(F.lit(cutoff), F.to_date(ARRIVAL_TS)).alias("days_ago"),
    )
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    pre_cutoff = "FILTER (WHERE days_ago > 0)"
    key_stats = (
        each_position_once(events)
        .groupBy(key)
        .agg(
            F.expr(
                f"max_by(struct({OP}, deleted, lacks), {position}) {pre_cutoff} AS last"
            ),
            F.expr(f"count(*) {pre_cutoff} AS changes"),
            F.expr(f"count_if(deleted) {pre_cutoff} AS deletes"),
            F.expr(f"min(days_ago) {pre_cutoff} AS idle_days"),
            F.expr(f"max(days_ago) {pre_cutoff} AS known_days"),
            F.expr(f"bool_or(deleted AND days_ago <= 0) AS {LABEL}"),
        )
    )
    all_null = " AND ".join(
        f"last.lacks.{quoted(f'lacks_{name}')}" for name in value_cols
    )
    return key_stats.filter("NOT last.deleted").selectExpr(
        key,
        LABEL,
        "last.lacks.*",
        f"{all_null} AS lacks_all",
        f"last.{OP} <=> '{CREATE}' AS just_created",
        f"last.{OP} <=> '{DELETE}' AS unflagged_delete",
        "deletes > 0 AS deleted_before",
        "ln(changes) AS log_changes",
        "ln(idle_days) AS log_idle_days",
        "ln(known_days) AS log_known_days",
    )


def score_deletion_risk(features: DataFrame, key: str, held_out: Column) -> DataFrame:
    """Score every key with a logistic regression trained on the rows that are not `held_out`."""
    feature_cols = [name for name in features.columns if name not in (key, LABEL)]
    dataset, train_stats = Scratch(features.sparkSession).keep_measured(
        features.withColumn("held_out", held_out),
        F.expr(f"array(count_if(NOT held_out), count_if(NOT held_out AND {LABEL}))"),
    )
    train_count, positive_count = train_stats
    base_rate = positive_count / train_count if train_count else 0.0
    if positive_count in (0, train_count):
        return dataset.select(key, "held_out", LABEL, F.lit(base_rate).alias("score"))

    # An L1 penalty of two standard errors drops the features that are no better than chance.
    l1_penalty = 2 * math.sqrt(base_rate * (1 - base_rate) / train_count)
    train_data = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(
        dataset.filter("NOT held_out").withColumn("label", F.col(LABEL).cast("double"))
    )
    estimator = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1, maxIter=30, tol=1e-4
    )
    model = estimator.fit(train_data)
    weights = zip(feature_cols, model.coefficients.toArray().tolist())
    terms = (F.col(quoted(name)).cast("double") * weight for name, weight in weights)
    log_odds = sum(terms, model.intercept)
    return dataset.select(
        key, "held_out", LABEL, (1 / (1 + F.exp(-log_odds))).alias("score")
    )
