"""Ticket predictors: priority, routing (issue group), CSAT and SLA breach.

Each model is one MLlib ``Pipeline``: categorical columns are filled with
'missing' and indexed with unseen values kept, numeric columns are
median-imputed, and all are fed to a random forest; classifiers also index
their label and map predictions back to label text. Training rows split 80/20 by a hash of the ticket id, so a ticket always
lands on the same side whatever the partitioning. Fitted pipelines are saved
and reloaded for scoring, never refitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, Imputer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.exprs import breach_by_rule, lookup, nan_to_null
from servicelens.functions.frames import with_scalars
from servicelens.operators.forest import Forest

# Case-insensitive, trimmed priority labels and their standard value; others are Medium.
PRIORITY_LABELS = {"low": "Low", "medium": "Medium", "high": "High", "critical": "Critical", "urgent": "Critical"}
FLAGS = ["is_weekend", "is_business_hours"]

MODEL_SPECS = {
    "priority_model": {"label": "priority_std", "kind": "classifier",
                       "categorical": ["channel", "issue_group", "subject", "language"], "numeric": FLAGS},
    "routing_model": {"label": "issue_group", "kind": "classifier",
                      "categorical": ["channel", "priority_std", "language"],
                      "numeric": FLAGS + ["first_response_minutes", "handling_minutes"]},
    "csat_model": {"label": "csat", "kind": "regressor",
                   "categorical": ["channel", "priority_std", "issue_group"],
                   "numeric": FLAGS + ["first_response_minutes", "resolution_minutes", "handling_minutes"]},
    "sla_model": {"label": "breach", "kind": "binary",
                  "categorical": ["channel", "priority_std", "issue_group"],
                  "numeric": FLAGS + ["first_response_minutes", "handling_minutes", "wait_minutes"]},
}


def standard_priority_label(c: Column) -> Column:
    return lookup(PRIORITY_LABELS, F.lower(F.trim(c)), "Medium")


def model_frame(tickets: DataFrame) -> DataFrame:
    """Feature columns shared by the four models."""
    hour = F.hour("created_at")
    return tickets.select(
        "ticket_id", "channel", "issue_group", "subject", "language",
        standard_priority_label(F.col("priority")).alias("priority_std"), F.col("priority").alias("priority_raw"),
        F.weekday("created_at").isin(5, 6).cast("double").alias("is_weekend"),
        hour.between(9, 17).cast("double").alias("is_business_hours"),
        *[F.col(c).cast("double").alias(c) for c in ("first_response_minutes", "resolution_minutes",
                                                     "handling_minutes", "wait_minutes")],
        nan_to_null("csat").alias("csat"),
        breach_by_rule().cast("double").alias("breach"))


def split(df: DataFrame, train_pct: int = 80, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64(F.col("ticket_id"), F.lit(seed)), F.lit(100))
    return df.filter(bucket < train_pct), df.filter(bucket >= train_pct)


def build_pipeline(name: str, trees: int = 100, depth: int = 6, seed: int = 42,
                   weight_col: str | None = None) -> Pipeline:
    spec = MODEL_SPECS[name]
    cats, nums = spec["categorical"], spec["numeric"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats], handleInvalid="keep"),
              Imputer(inputCols=nums, outputCols=[f"{c}__imp" for c in nums], strategy="median")]
    columns = [f"{c}__idx" for c in cats], [f"{c}__imp" for c in nums]
    if spec["kind"] == "regressor":
        return Pipeline(stages=stages + [Forest(*columns, spec["label"], classify=False, trees=trees, depth=depth, seed=seed)])
    label = StringIndexer(inputCol=spec["label"], outputCol="label", handleInvalid="error",
                          stringOrderType="alphabetAsc")
    return Pipeline(stages=[label] + stages + [Forest(*columns, "label", classify=True, trees=trees, depth=depth, seed=seed,
                                                      weight_col=weight_col)])


def prepare(df: DataFrame, name: str) -> DataFrame:
    spec = MODEL_SPECS[name]
    out = df.fillna("missing", subset=spec["categorical"])
    if spec["kind"] != "regressor":
        out = out.withColumn(spec["label"], F.col(spec["label"]).cast("string"))
    return out


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes · n_class) per label value."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    totals = counts.agg(F.sum("_n_class").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return with_scalars(counts, totals).select(label, (F.col("_n") / (F.col("_k") * F.col("_n_class"))).alias("_weight"))


def labelled_split(tickets: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test rows: tickets with a priority and a rating."""
    return split(model_frame(tickets).filter(F.col("priority_raw").isNotNull() & F.col("csat").isNotNull()), seed=seed)


def fit_models(tickets: DataFrame, trees: int = 100, depth: int = 6, seed: int = 42):
    """Fit the four pipelines on the training split; returns (models, test frame).

    The training split is persisted (memory and disk, recomputable from its
    lineage if an executor is lost) because every pipeline stage scans it.
    """
    train, test = labelled_split(tickets, seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    models = {}
    for name, spec in MODEL_SPECS.items():
        tr = prepare(train, name).filter(F.col(spec["label"]).isNotNull())
        weight = None
        if spec["kind"] == "binary":
            tr = tr.join(F.broadcast(class_weights(tr, spec["label"])), spec["label"])
            weight = "_weight"
        models[name] = build_pipeline(name, trees, depth, seed, weight).fit(tr)
    train.unpersist()
    return models, test


def _label_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def predict(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the model's prediction. Classifiers also get ``predicted_label``; their rows need no label."""
    frame = prepare(df, name)
    if MODEL_SPECS[name]["kind"] == "regressor":
        return model.transform(frame)
    scored = PipelineModel(model.stages[1:]).transform(frame)
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=_label_of(model)).transform(scored)


def evaluate(models: dict, test: DataFrame) -> DataFrame:
    """(model, metric, value, n_test) rows: accuracy and F1 for classifiers (binary F1
    for the breach model), MAE and R² for the CSAT regressor. n_test counts all test rows,
    also those without the label that a model predicts."""
    parts, n_test = [], test.count()
    for name, spec in MODEL_SPECS.items():
        scored = predict(models[name], test.filter(F.col(spec["label"]).isNotNull()), name)
        if spec["kind"] == "regressor":
            y, p = F.col(spec["label"]), F.col("prediction")
            m = scored.agg(F.avg(F.abs(y - p)).alias("mae"),
                           (1 - F.sum((y - p) ** 2) / (F.count(F.lit(1)) * F.var_pop(y))).alias("r2"))
            metrics = {"mae": "mae", "r2": "r2"}
        else:
            y = F.col(spec["label"]).cast("string")
            p = F.col("predicted_label")
            cells = scored.groupBy(y.alias("y"), p.alias("p")).agg(F.count(F.lit(1)).alias("c"))
            if spec["kind"] == "binary":
                pos = "1.0"
                m = cells.agg((F.sum(F.when(F.col("y") == F.col("p"), F.col("c"))) / F.sum("c")).alias("accuracy"),
                              F.sum(F.when((F.col("y") == pos) & (F.col("p") == pos), F.col("c"))).alias("tp"),
                              F.sum(F.when((F.col("y") != pos) & (F.col("p") == pos), F.col("c"))).alias("fp"),
                              F.sum(F.when((F.col("y") == pos) & (F.col("p") != pos), F.col("c"))).alias("fn"))
                m = m.withColumn("f1", F.coalesce(2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")),
                                                  F.lit(0.0)))
            else:
                per = cells.groupBy("y").agg(F.sum("c").alias("support"),
                                             F.sum(F.when(F.col("y") == F.col("p"), F.col("c"))).alias("tp"))
                pred = cells.groupBy(F.col("p").alias("y")).agg(F.sum("c").alias("predicted"))
                cls = per.join(pred, "y", "left").fillna(0, subset=["predicted", "tp"])
                f1 = F.when(F.col("support") + F.col("predicted") > 0,
                            2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
                m = cls.agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                            (F.sum(f1 * F.col("support")) / F.sum("support")).alias("f1"))
            metrics = {"accuracy": "accuracy", "f1": "f1"}
        parts.append(m.select(F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.lit(k).alias("metric"),
                                                           F.col(v).cast("double").alias("value"),
                                                           F.lit(n_test).cast("long").alias("n_test"))
                                                  for k, v in metrics.items()])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_report(models: dict, test: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every classifier for each label that is true for or predicted on a test row.

    Rows without the true label are left out. Each row counts once for its true and once for its
    predicted label, so one small aggregate per model holds everything. A ratio over nothing is 0.
    """
    parts = []
    for name, spec in MODEL_SPECS.items():
        if spec["kind"] == "regressor":
            continue
        scored = predict(models[name], test.filter(F.col(spec["label"]).isNotNull()), name)
        shown = (lambda c: (c.cast("double") == 1).cast("string")) if spec["kind"] == "binary" else (lambda c: c.cast("string"))
        sides = scored.select(shown(F.col(spec["label"])).alias("y"), shown(F.col("predicted_label")).alias("p")).select(
            F.explode(F.array(*[F.struct(F.col(c).alias("label"), F.lit(c).alias("side"), (F.col("y") == F.col("p")).alias("hit"))
                                for c in ("y", "p")])).alias("s")).select("s.*")
        parts.append(sides.groupBy(F.lit(name).alias("model"), "label").agg(
            F.count_if(F.col("side") == "y").alias("support"), F.count_if(F.col("side") == "p").alias("predicted"),
            F.count_if((F.col("side") == "y") & F.col("hit")).alias("correct")))
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return reduce(DataFrame.unionByName, parts).select(
        "*", ratio(F.col("correct"), F.col("predicted")).alias("precision"), ratio(F.col("correct"), F.col("support")).alias("recall"),
        ratio(2 * F.col("correct"), F.col("support") + F.col("predicted")).alias("f1"))


def score(models: dict, tickets: DataFrame) -> DataFrame:
    """Score every ticket row with all four models (no refitting), one after another on the same rows."""
    labels = _label_of(models["sla_model"])
    results = {
        "priority_model": ("predicted_priority", F.col("predicted_label")),
        "routing_model": ("predicted_issue_group", F.col("predicted_label")),
        "csat_model": ("predicted_csat", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))),
        "sla_model": ("breach_probability", vector_to_array("probability")[labels.index("1.0")] if "1.0" in labels else F.lit(0.0)),
    }
    frame = model_frame(tickets)
    for name, (column, result) in results.items():
        frame = predict(models[name], frame, name).select(*frame.columns, result.alias(column))
    return frame.select("ticket_id", *[column for column, _ in results.values()])
