"""A random forest classifier trained on analysts' risk verdicts for conversations."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_private
from flowsift.functions.services import ADMIN_PORTS, DNS_PORTS, WEB_PORTS, has_dst_port
from flowsift.models.training import repartition_deterministically
from flowsift.operators.tuning import latest_verdicts
from flowsift.schemas import CONVERSATION_KEY
from flowsift.sources.scratch import cached


def _feature_aggregates() -> dict[str, Column]:
    """Return per-conversation feature aggregates. All sums are over integers, so deterministic."""
    total_bytes = F.sum("in_bytes")
    total_packets = F.sum("in_packets")
    duration_seconds = times.seconds_between(
        F.min("ingestion_time"), F.max("ingestion_time")
    )
    features = {
        "bytes_per_flow": F.try_divide(total_bytes, F.count("in_bytes")),
        "bytes_per_packet": F.try_divide(total_bytes, total_packets),
        "size_evenness": F.try_divide(F.min("in_bytes"), F.max("in_bytes")),
        "longest_flow_ms": F.max("flow_duration_ms"),
        "seconds_between_flows": F.try_divide(duration_seconds, F.count("*") - 1),
        "from_inside": is_private("src_ip"),
        "to_inside": is_private("dst_ip"),
        "to_dns": has_dst_port(DNS_PORTS),
        "to_web": has_dst_port(WEB_PORTS),
        "to_admin": has_dst_port(ADMIN_PORTS),
        "over_tcp": F.lower("protocol_name") == "tcp",
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(-1.0))
        for name, value in features.items()
    }


def conversation_features(flows: DataFrame) -> DataFrame:
    """Return one feature row per conversation whose four key columns are all non-null."""
    return (
        flows.dropna(subset=CONVERSATION_KEY)
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.count("*").alias("flow_count"),
            F.coalesce(F.sum("in_bytes"), F.lit(0)).alias("total_bytes"),
            *(value.alias(name) for name, value in _feature_aggregates().items()),
        )
    )


def with_labels_and_split(
    conversations: DataFrame, labels: DataFrame, test_start: datetime
) -> DataFrame:
    """Add each conversation's latest `risk_label` and assign its `split` by label timestamp."""
    split = (
        F.when(F.col("verdict").isNull(), "unlabeled")
        .when(F.col("verdict.labeled_at") < times.timestamp_or_now(test_start), "train")
        .otherwise("test")
    )
    return (
        conversations.join(latest_verdicts(labels), list(CONVERSATION_KEY), "left")
        .withColumns({"risk_label": F.col("verdict.risk_label"), "split": split})
        .drop("verdict")
    )


def fit(
    examples: DataFrame, num_trees: int = 20, seed: int = 0
) -> PipelineModel | None:
    """Fit the classifier on the 'train' split only. Return None if that split is empty."""
    train_df = examples.filter(F.col("split") == "train")
    if not (row_count := train_df.count()):
        return None
    feature_cols = ["dst_port", "flow_count", "total_bytes", *_feature_aggregates()]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=7,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    with cached(
        repartition_deterministically(train_df, CONVERSATION_KEY, row_count)
    ) as cached_df:
        # "keep" reserves an extra class; without it, the forest rejects single-class training data.
        indexer = StringIndexer(
            inputCol="risk_label", outputCol="label", handleInvalid="keep"
        )
        indexer_model = indexer.fit(cached_df)
        forest_model = forest.fit(
            assembler.transform(indexer_model.transform(cached_df))
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer_model.labels
    )
    return PipelineModel([assembler, forest_model, label_decoder])


def predict(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each conversation's `predicted_label`, with its class probability as `confidence`."""
    passthrough_cols = (
        *CONVERSATION_KEY,
        "flow_count",
        "total_bytes",
        "risk_label",
        "split",
    )
    if model is None:
        null_predictions = (
            "string(NULL) AS predicted_label",
            "double(NULL) AS confidence",
        )
        return examples.selectExpr(*passthrough_cols, *null_predictions)
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(examples).select(
        *passthrough_cols, "predicted_label", confidence
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute recall per `risk_label` on the 'test' split. The 'all' row is overall accuracy."""
    return (
        predictions.filter(F.col("split") == "test")
        .withColumn("correct", F.col("predicted_label") == F.col("risk_label"))
        .withColumn("risk_label", F.explode(F.array("risk_label", F.lit("all"))))
        .groupBy("risk_label")
        .agg(F.count("*").alias("test_rows"), F.count_if("correct").alias("correct"))
        .withColumn("recall", F.col("correct") / F.col("test_rows"))
    )
