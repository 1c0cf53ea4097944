"""Forecast topic throughput and predict send loss from the logs.

Both models are fitted to a small table of counts, so only the aggregation scales with traffic.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    var_samp,
    xxhash64,
)

from recordflow.functions.clock import HOUR, duration_micros, shift, time_bucket_index
from recordflow.operators.delivery import match_attempts
from recordflow.operators.joins import lookup_join
from recordflow.schemas import SEND_KEY
from recordflow.sources.workspace import stage

# Minimum weight of a topic's own hourly means when blended with the pooled seasonality of all topics.
MIN_TOPIC_WEIGHT = 0.7

# A class of sends needs about this many expected losses before its observed data outweighs the prior.
PRIOR_LOSSES = 50


def forecast_throughput(records: DataFrame, held_out_hours: int = 48) -> DataFrame:
    """Forecast each topic's hourly record count for the last ``held_out_hours`` from earlier data.

    The forecast is the topic's mean for that hour of the day, shrunk towards the pooled daily
    seasonality of all topics to the extent that sampling noise explains their difference. Returns
    no rows if there is less than a day of training data.
    """
    hourly = _hourly_counts(records).withColumn("hour_of_day", pmod("hour", lit(24)))
    is_held_out = col("hour") > col("last_hour") - held_out_hours
    profile = (
        hourly.filter(~is_held_out)
        .groupBy("topic", "hour_of_day")
        .agg(
            avg("actual").alias("own"), (var_samp("actual") / count("*")).alias("noise")
        )
    )
    by_topic = Window.partitionBy("topic")
    by_hour = Window.partitionBy("hour_of_day")
    topic_mean = col("own")
    pooled_mean = col("shared")
    topic_share = try_divide(
        F.sum(topic_mean).over(by_topic), F.sum("all_topics").over(by_topic)
    )
    noise_share = try_divide(
        F.sum("noise").over(by_topic),
        F.sum((topic_mean - pooled_mean) ** 2).over(by_topic),
    )
    weight = greatest(1 - coalesce(noise_share, lit(0)), lit(MIN_TOPIC_WEIGHT))
    model = (
        profile.withColumn("all_topics", F.sum(topic_mean).over(by_hour))
        .withColumn("shared", col("all_topics") * topic_share)
        .withColumn("forecast", weight * topic_mean + (1 - weight) * pooled_mean)
        .withColumn("hours_learned", count("*").over(by_topic))
        .filter(col("hours_learned") == 24)
    )
    hour_start = timestamp_micros(col("hour") * duration_micros(HOUR)).alias(
        "hour_start"
    )
    predictions = hourly.filter(is_held_out).join(model, ["topic", "hour_of_day"])
    return predictions.select("topic", hour_start, "actual", "forecast")


def _hourly_counts(records: DataFrame) -> DataFrame:
    """Count records (``actual``) per topic and ``hour`` over the whole log, zero-filling gaps."""
    hour = time_bucket_index("appended_at", HOUR).alias("hour")
    counts = stage(records.groupBy("topic", hour).agg(count("*").alias("actual")))
    hour_range = counts.agg(F.min("hour"), F.max("hour")).first()
    first_hour, last_hour = (lit(bound).cast("bigint") for bound in hour_range)
    topics = counts.select("topic").distinct()
    topic_hours = topics.select(
        "topic",
        explode(sequence(first_hour, last_hour)).alias("hour"),
        last_hour.alias("last_hour"),
    )
    return topic_hours.join(counts, ["topic", "hour"], "left").fillna({"actual": 0})


def predict_send_loss(
    send_log: DataFrame, records: DataFrame, held_out_period: timedelta = 48 * HOUR
) -> DataFrame:
    """Predict each attempt's loss probability, training on all but the last ``held_out_period``.

    The baseline odds for each ``acks`` setting are adjusted first for value size and then for
    topic, each time by the smoothed ratio of observed losses to those the model expects so far.
    """
    cutoff = send_log.agg(shift(F.max("sent_at"), -held_out_period)).scalar()
    size_class = floor(log2(greatest("value_bytes", lit(0)) + 1.0))
    send_features = send_log.select(
        *SEND_KEY,
        (col("sent_at") > cutoff).alias("held_out"),
        # Hashing gives null its own non-null class, so it works as a join key.
        xxhash64("acks").alias("acks_class"),
        size_class.alias("size_class"),
    )
    attempts = stage(
        match_attempts(send_features, records).select(
            *send_features.columns, (col("copies") == 0).alias("lost")
        )
    )
    features = ["acks_class", "size_class", "topic"]
    is_training = ~col("held_out")
    class_counts = attempts.groupBy(*features).agg(
        count_if(is_training).alias("sent"),
        count_if(is_training & col("lost")).alias("losses"),
    )

    def sum_by(value: Column, feature: str) -> Column:
        return F.sum(value).over(Window.partitionBy(feature))

    sent = col("sent")
    losses = col("losses")
    odds = col("odds")
    probability = odds / (1 + odds)
    model = class_counts.withColumn(
        "odds",
        (sum_by(losses, features[0]) + 1) / (sum_by(sent - losses, features[0]) + 1),
    )
    for feature in features[1:]:
        observed = sum_by(losses, feature)
        expected = sum_by(sent * probability, feature)
        model = model.withColumn(
            "odds", odds * (observed + PRIOR_LOSSES) / (expected + PRIOR_LOSSES)
        )
    scored = lookup_join(
        attempts, stage(model.select(*features, probability.alias("p_lost"))), features
    )
    return scored.select("producer_id", "producer_seq", "lost", "held_out", "p_lost")
