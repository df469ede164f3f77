"""Models learned from the current response rows with Spark ML.

Features are built from the answers: single-choice answers are indexed and
one-hot encoded, multi-select answers become binary label vectors
(``CountVectorizer`` over the tokens), and year answers become numbers.
Every stage is a distributed Spark ML estimator; vocabularies hold every label
that the answers name.

Respondents whose id is a multiple of five are held out of training and
used to report model quality.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions import answered, leading_integer, leading_number, percent, tokens, whole_number
from canvass.operators.current import current_rows
from canvass.session import cut_lineage, work_path
from canvass.sources.schema import HAVE_WORKED_WITH_COLUMNS

SINGLE_CHOICE = [
    "main_branch", "age", "remote_work", "ed_level", "org_size", "purchase_influence", "country",
    "so_visit_freq", "so_account", "ai_select", "ai_sent", "ai_threat", "industry",
]
MULTI_CHOICE = ["employment", "dev_type", "language_have_worked_with", "learn_code", "coding_activities"]
YEARS = ["years_code", "years_code_pro", "work_exp"]


def model_inputs(responses: DataFrame, *extra: str) -> DataFrame:
    """Current rows narrowed to the id, ``extra`` and the answers the features
    read, written to the checkpoint folder: every fitting pass then reads these
    columns only, not whole answer rows."""
    return cut_lineage(current_rows(responses).select("response_id", *extra, *SINGLE_CHOICE, *MULTI_CHOICE, *YEARS))


def held_out(col: str = "response_id") -> F.Column:
    """Rows kept out of training: ids that are multiples of five."""
    return F.pmod(F.col(col), F.lit(5)) == 0


def answer_features(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Add model inputs to ``df``: cleaned single-choice text, token arrays and
    year numbers (NULL when unanswered)."""
    out = df
    for c in SINGLE_CHOICE:
        if c not in exclude:
            out = out.withColumn(f"_s_{c}", F.coalesce(F.when(answered(c), F.col(c)), F.lit("(missing)")))
    for c in MULTI_CHOICE:
        if c not in exclude:
            out = out.withColumn(
                f"_m_{c}",
                F.when(answered(c), F.array_distinct(tokens(c))).otherwise(F.array().cast("array<string>")),
            )
    multis = [c for c in MULTI_CHOICE if c not in exclude]
    if multis:
        # One array of question-tagged labels, so a single vocabulary pass
        # covers every multi-select question.
        out = out.withColumn(
            "_m_all", F.concat(*[F.transform(f"_m_{c}", lambda x: F.concat(F.lit(f"{c}="), x)) for c in multis])
        )
    for c in YEARS:
        if c not in exclude:
            years = F.when(F.lower(F.col(c)).contains("less than"), F.lit(0.5)).when(
                F.lower(F.col(c)).contains("more than"), F.lit(51.0)
            ).otherwise(leading_integer(c).cast("double"))
            out = out.withColumn(f"_y_{c}", F.when(answered(c), years))
    return out


# No limit on the size of a vocabulary.
ALL_LABELS = 2**31 - 1


def feature_stages(exclude: tuple[str, ...] = ()) -> list:
    singles = [c for c in SINGLE_CHOICE if c not in exclude]
    multis = [c for c in MULTI_CHOICE if c not in exclude]
    years = [c for c in YEARS if c not in exclude]
    stages = [
        StringIndexer(
            inputCols=[f"_s_{c}" for c in singles], outputCols=[f"_i_{c}" for c in singles], handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=[f"_i_{c}" for c in singles], outputCols=[f"_o_{c}" for c in singles], handleInvalid="keep"),
    ]
    if multis:
        stages.append(
            CountVectorizer(
                inputCol="_m_all", outputCol="_v_all", binary=True, vocabSize=ALL_LABELS, minDF=1.0
            )
        )
    stages.append(Imputer(inputCols=[f"_y_{c}" for c in years], outputCols=[f"_z_{c}" for c in years], strategy="median"))
    stages.append(
        VectorAssembler(
            inputCols=[f"_o_{c}" for c in singles] + (["_v_all"] if multis else []) + [f"_z_{c}" for c in years],
            outputCol="features",
            handleInvalid="keep",
        )
    )
    return stages


def stored_model(model: PipelineModel, path: str | None, spark: SparkSession) -> PipelineModel:
    """Save ``model`` to ``path``, or to a new folder under the checkpoint folder, and
    load it again. A freshly fitted model holds its training summary and through it the
    session, which Spark cannot send to tasks once anything observes a query."""
    path = path or work_path(spark, f"model-{uuid.uuid4().hex}")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored)


def train_jobsat_classifier(responses: DataFrame, model_path: str | None = None):
    """Fit a classifier of high job satisfaction (8 or more) on the current
    rows outside the held-out set.  Returns ``(scores, held_out_auc, model)``
    where ``scores`` has ``response_id, score`` for every current row."""
    cur = model_inputs(responses, "job_sat")
    js = whole_number("job_sat", 0, 10)
    data = answer_features(cur.withColumn("label", F.when(js.isNotNull(), (js >= 8).cast("double"))))
    train = data.filter(F.col("label").isNotNull() & ~held_out())
    pipeline = Pipeline(stages=feature_stages() + [LogisticRegression(regParam=0.01, maxIter=50)])
    model = stored_model(pipeline.fit(train), model_path, responses.sparkSession)
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    test = scored.filter(F.col("label").isNotNull() & held_out())
    auc = _auc(test.select("score", "label"))
    return scored.select("response_id", "score"), auc, model


def train_pay_model(responses: DataFrame, model_path: str | None = None):
    """Fit a model of log dollar pay on the current rows outside the held-out
    set.  Returns ``(predictions, held_out_r2, model)`` where ``predictions``
    has ``response_id, predicted_usd`` for every current row."""
    cur = model_inputs(responses, "converted_comp_yearly")
    usd = leading_number("converted_comp_yearly")
    labelled = F.when(answered("converted_comp_yearly") & (usd > 0), F.log(usd))
    data = answer_features(cur.withColumn("label", labelled))
    train = data.filter(F.col("label").isNotNull() & ~held_out())
    pipeline = Pipeline(stages=feature_stages() + [LinearRegression(regParam=0.05, elasticNetParam=0.0, maxIter=50)])
    model = stored_model(pipeline.fit(train), model_path, responses.sparkSession)
    pred = model.transform(data)
    test = pred.filter(F.col("label").isNotNull() & held_out())
    stats = test.agg(
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("res"),
        F.avg("label").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    tot = test.agg(F.sum((F.col("label") - F.lit(stats["mean"])) ** 2).alias("tot")).first()["tot"]
    r2 = 1.0 - stats["res"] / tot if tot else float("nan")
    return pred.select("response_id", F.exp("prediction").alias("predicted_usd")), r2, model


def segment_respondents(
    responses: DataFrame, k: int = 6, model_path: str | None = None, seed: int = 7, keep: tuple[str, ...] = ()
):
    """Cluster current respondents by the technologies they used last year
    (k-means over binary technology vectors).  Returns ``(members, profile,
    model)``: each respondent's segment with the ``keep`` columns, and per
    segment its size, share and the technologies most over-represented in it."""
    empty = F.array().cast("array<string>")
    items = F.array_distinct(
        F.filter(
            F.concat(*[F.when(answered(c), tokens(c)).otherwise(empty) for c in HAVE_WORKED_WITH_COLUMNS]),
            lambda x: x != F.lit(""),
        )
    )
    # Each k-means pass reads the written item arrays, not whole answer rows.
    data = cut_lineage(current_rows(responses).select("response_id", *keep, items.alias("items")))
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="items", outputCol="features", binary=True, vocabSize=ALL_LABELS, minDF=1.0),
            KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = stored_model(pipeline.fit(data), model_path, responses.sparkSession)
    members = model.transform(data).select(
        "response_id", *keep, F.col("segment").cast("int").alias("segment"), "items"
    )
    return members.select("response_id", *keep, "segment"), describe_segments(members), model


def segment_mix_by_country(members: DataFrame) -> DataFrame:
    """Per country, each segment's respondents and share of the country's
    segmented respondents; rows without an answered country are left out."""
    counts = members.filter(answered("country")).groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("respondents")
    )
    total = F.sum("respondents").over(Window.partitionBy("country"))
    return counts.select(
        "country",
        "segment",
        "respondents",
        total.alias("country_respondents"),
        percent(F.col("respondents"), total).alias("percent"),
    ).orderBy("country", "segment")


def describe_segments(members: DataFrame, top: int = 5) -> DataFrame:
    """Per segment: respondents, their share, and the ``top`` technologies whose
    share in the segment most exceeds their share overall."""
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("respondents"))
    everyone = F.sum("respondents").over(Window.partitionBy())
    sizes = sizes.withColumn("_all", everyone)
    per_item = members.select("segment", F.explode("items").alias("item")).groupBy("segment", "item").agg(
        F.count(F.lit(1)).alias("n")
    )
    overall = per_item.groupBy("item").agg(F.sum("n").alias("n_all"))
    compared = per_item.join(overall, "item").join(sizes, "segment").withColumn(
        "excess", F.col("n") / F.col("respondents") - F.col("n_all") / F.col("_all")
    )
    ranked = compared.withColumn(
        "_r", F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("excess"), "item"))
    ).filter(F.col("_r") <= top)
    tops = ranked.groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "item"))), lambda s: s["item"]).alias(
            "top_technologies"
        )
    )
    return sizes.join(tops, "segment", "left").select(
        "segment",
        "respondents",
        F.round(F.col("respondents") * 100.0 / F.col("_all"), 2).alias("percent"),
        "top_technologies",
    ).orderBy("segment")
