"""Overdue risk: which newly raised findings will go overdue.

Features come only from what a finding's first export shows (company,
sub-category, source, mode, days from event to due date, event weekday)
and from its reporter's history strictly before that export's date (keys
reported, keys that went overdue). The label is whether any later version
was OVERDUE. A logistic regression is trained on findings first exported
before the cut-off and scores open findings first exported on or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftscore.functions.text import clean_key, norm_upper, trim_spaces
from shiftscore.functions.time import archive_date, event_time, parse_due_date
from shiftscore.operators.facts import ORDER_COLUMNS

CATEGORICAL = ("owner_company", "subcategory", "source", "mode")
NUMERIC = ("due_gap_days", "event_weekday", "prior_keys", "prior_overdue", "prior_rate")
SCORED_STATUSES = ("OPEN", "SUBMITTED", "PROGRESS")


def first_versions(finding_rows: DataFrame) -> DataFrame:
    """Per key: the first row's features, its export date and the label."""
    rows = finding_rows.withColumn("record_key", clean_key("task_id")).where(
        F.col("record_key").isNotNull())
    values = F.struct(
        archive_date("archive").alias("first_day"),
        trim_spaces("person_id").alias("reporter_id"),
        trim_spaces("owner_company").alias("owner_company"),
        norm_upper("subcategory").alias("subcategory"), norm_upper("source").alias("source"),
        norm_upper("mode").alias("mode"), norm_upper("status").alias("first_status"),
        F.datediff(parse_due_date("due_text"), F.to_date(event_time())).alias("due_gap_days"),
        F.weekday(event_time()).alias("event_weekday"))
    first = F.min_by(values, F.struct(*[F.col(c) for c in ORDER_COLUMNS]))
    overdue = F.max(F.coalesce(norm_upper("status") == "OVERDUE", F.lit(False)).cast("int"))
    overdue_day = F.min(F.when(norm_upper("status") == "OVERDUE", archive_date("archive")))
    return (rows.groupBy("record_key")
            .agg(first.alias("_f"), overdue.alias("label"), overdue_day.alias("overdue_day"))
            .select("record_key", "_f.*", F.col("label").cast("double"), "overdue_day"))


def with_reporter_history(keys: DataFrame) -> DataFrame:
    """Add the reporter's keys and overdue keys seen strictly before the
    key's first export date.

    Counts are first reduced to one row per reporter and day, so the
    running sums never hold more than a reporter's active days, however
    many findings one reporter files.
    """
    new = keys.groupBy("reporter_id", F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("_new"))
    late = keys.where(F.col("overdue_day").isNotNull()).groupBy(
        "reporter_id", F.col("overdue_day").alias("day")).agg(F.count(F.lit(1)).alias("_late"))
    daily = new.join(late, ["reporter_id", "day"], "full").fillna(0, ["_new", "_late"])
    w = Window.partitionBy("reporter_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    history = daily.select(
        "reporter_id", F.col("day").alias("first_day"),
        F.coalesce(F.sum("_new").over(w), F.lit(0)).cast("double").alias("prior_keys"),
        F.coalesce(F.sum("_late").over(w), F.lit(0)).cast("double").alias("prior_overdue"))
    # One row per reporter and day: broadcast when small, so a reporter
    # with a third of all keys does not skew a shuffle join.
    out = keys.join(history, ["reporter_id", "first_day"], "left")
    return out.withColumn("prior_rate", (F.col("prior_overdue") + 1) / (F.col("prior_keys") + 2))


def risk_pipeline() -> Pipeline:
    """Category indexing and one-hot encoding, mean imputation of missing
    numbers, then a regularised logistic regression. Training is
    deterministic: the same rows give the same model and risks."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_imp" for c in NUMERIC])
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def prepare(finding_rows: DataFrame) -> DataFrame:
    """First-version features, reporter history and label of every finding key."""
    keys = with_reporter_history(first_versions(finding_rows))
    # Spark ML cannot name a category after an empty text.
    keys = keys.withColumns({c: F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("NONE"))
                             .otherwise(F.col(c)) for c in CATEGORICAL})
    return keys.withColumns({c: F.col(c).cast("double") for c in NUMERIC})


def train(prepared: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Fit the risk pipeline on keys first exported before ``cutoff``."""
    return risk_pipeline().fit(prepared.where(F.col("first_day") < F.lit(cutoff)))


def score(model: PipelineModel, prepared: DataFrame, cutoff: dt.date) -> DataFrame:
    """Risk of open keys first exported on or after ``cutoff`` (with their label)."""
    todo = prepared.where((F.col("first_day") >= F.lit(cutoff))
                          & F.col("first_status").isin(*SCORED_STATUSES))
    scored = model.transform(todo)
    return scored.select("record_key", vector_to_array("probability")[1].alias("risk"), "label")
