"""Predict whether a new visitor will return, based on their first session."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import storage
from sitetally.functions import clock, fields
from sitetally.functions.aggregates import nulls_last
from sitetally.plans.arguments import validate_date_range
from sitetally.sources import tables

FIRST_SCORED_DAY = "20250105"
LAST_SCORED_DAY = "20250118"
HORIZON = 14 * clock.DAY
MODEL_NAME = "return_visit_model"

CATEGORICAL_FEATURES = ("category", "operating_system", "browser", "country", "medium")
ACTION_EVENTS = (
    "scroll",
    "click",
    "view_search_results",
    "form_start",
    "consult_call",
    "message_send",
    "sign_up",
)

_USER_COL = "user_pseudo_id"
_NUMERIC_FEATURES = ("engaged", "signed_in", "log_views", "log_seconds", *ACTION_EVENTS)


def build_new_visitor_features(events: DataFrame) -> DataFrame:
    """Return the features, ``arrival`` time and ``returned`` label for each user with a first session.

    Features use only events from session number 1. Later events are reduced to the first and last timestamp
    of each horizon-sized time bucket. The horizon cannot fit between those two timestamps, so if it
    contains any of the bucket's events, it also contains one of the two.
    """
    timestamp = F.col("event_timestamp")
    is_first_session = F.col("number") == 1
    flags = {
        "engaged": fields.is_engaged(),
        "signed_in": fields.account_id().isNotNull(),
        **{name: fields.is_event(name) for name in ACTION_EVENTS},
    }
    buckets_df = (
        events.withColumns(
            {
                "number": fields.session_number(),
                "event_timestamp": clock.clamp_timestamp(timestamp),
            }
        )
        .filter(F.col(_USER_COL).isNotNull() & (F.col("number") >= 1))
        .select(
            _USER_COL,
            timestamp,
            F.when(~is_first_session, clock.bucket_number(timestamp, HORIZON)).alias(
                "block"
            ),
            *(
                F.when(is_first_session, fields.dimension(name)).alias(name)
                for name in CATEGORICAL_FEATURES
            ),
            fields.page_views().alias("page_views"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .groupBy(_USER_COL, "block", *CATEGORICAL_FEATURES)
        .agg(
            F.min(timestamp).alias("first_us"),
            F.max(timestamp).alias("last_us"),
            F.sum("page_views").alias("page_views"),
            *(F.bool_or(name).alias(name) for name in flags),
        )
    )

    in_first_session = F.col("block").isNull()
    session_start = F.min(F.when(in_first_session, F.col("first_us")))
    session_end = F.max(F.when(in_first_session, F.col("last_us")))
    visitors = buckets_df.groupBy(_USER_COL).agg(
        session_start.alias("arrival"),
        F.min(
            F.when(
                in_first_session,
                F.struct("first_us", *nulls_last(*CATEGORICAL_FEATURES)),
            )
        ).alias("traits"),
        F.log1p(F.sum(F.when(in_first_session, F.col("page_views")))).alias(
            "log_views"
        ),
        F.log1p((session_end - session_start) / clock.SECOND).alias("log_seconds"),
        *(
            F.bool_or(in_first_session & F.col(name)).cast("double").alias(name)
            for name in flags
        ),
        F.flatten(
            F.collect_list(F.when(~in_first_session, F.array("first_us", "last_us")))
        ).alias("later"),
    )
    returned = F.exists("later", lambda ts: (ts - F.col("arrival")).between(1, HORIZON))
    return visitors.filter(F.col("arrival").isNotNull()).select(
        _USER_COL,
        "arrival",
        returned.alias("returned"),
        *(f"traits.{name}" for name in CATEGORICAL_FEATURES),
        *_NUMERIC_FEATURES,
    )


def train(visitors: DataFrame) -> PipelineModel:
    """Fit a logistic regression, using feature hashing to avoid collecting distinct category values.

    One featureless example per class is added, as in Laplace smoothing. This keeps the model well defined
    when the training data contains only one class.
    """
    smoothing_df = visitors.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("returned")
    )
    train_df = visitors.unionByName(smoothing_df, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=[*CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
            outputCol="features",
            numFeatures=2**12,
        ),
        LogisticRegression(regParam=0.02, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("returned").cast("double"))
    )


def score(model: PipelineModel, visitors: DataFrame) -> DataFrame:
    return_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(visitors).select(
        _USER_COL, "returned", return_probability.alias("probability")
    )


def return_visit_model(
    spark: SparkSession,
    data_dir: str,
    start: str = FIRST_SCORED_DAY,
    end: str = LAST_SCORED_DAY,
    output: str | None = None,
) -> DataFrame:
    """Predict the ``probability`` of a return within 14 days for visitors first seen from ``start`` to ``end``.

    The model is trained on visitors first seen before ``start``. It is saved under ``output`` alongside earlier
    versions, then reloaded for scoring. ``returned`` holds the actual outcome.
    """
    validate_date_range(start, end)
    start_us = clock.start_of_day(start)
    end_us = clock.start_of_day(end) + clock.DAY
    visitors = storage.stage(
        build_new_visitor_features(tables.read_daily_events(spark, data_dir)).filter(
            F.col("arrival") < end_us
        )
    )
    trained_at = dt.datetime.now(dt.timezone.utc)
    path = f"{storage.resolve_output_folder(spark, output)}/_models/{MODEL_NAME}/{trained_at:%Y%m%dT%H%M%S%f}"
    train(visitors.filter(F.col("arrival") < start_us)).save(path)
    return score(
        PipelineModel.load(path), visitors.filter(F.col("arrival") >= start_us)
    )
