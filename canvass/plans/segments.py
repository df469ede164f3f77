"""Reports comparing groups of respondents: age, role, organisation size,
professional versus learner, country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import answered, mentions, mentions_any, natural_order, percent, tokens
from canvass.operators.choices import distribution, explode_choices, label_counts, top_choice


def ai_adoption_by_age(responses: DataFrame) -> DataFrame:
    """Share of each age group answering exactly ``Yes`` to using AI tools."""
    rows = responses.filter(answered("age") & answered("ai_select"))
    agg = rows.groupBy("age").agg(
        F.count_if(F.col("ai_select") == F.lit("Yes")).alias("users"),
        F.count(F.lit(1)).alias("respondents"),
    )
    return agg.select("age", "users", "respondents", percent("users", "respondents").alias("percentage")).orderBy(
        "age"
    )


def ai_adoption_by_role(responses: DataFrame) -> DataFrame:
    """Share of each developer role answering exactly ``Yes`` to using AI
    tools; a row counts once for each distinct role it names."""
    rows = responses.filter(answered("dev_type") & answered("ai_select")).select(
        F.explode(F.array_distinct(tokens("dev_type"))).alias("dev_type"), "ai_select"
    )
    agg = rows.groupBy("dev_type").agg(
        F.count_if(F.col("ai_select") == F.lit("Yes")).alias("users"),
        F.count(F.lit(1)).alias("respondents"),
    )
    return agg.select(
        "dev_type", "users", "respondents", percent("users", "respondents").alias("percentage")
    ).orderBy(F.desc("respondents"), "dev_type")


def ai_sentiment_by_role(responses: DataFrame) -> DataFrame:
    """Feeling about AI tools per developer role, as shares within the role
    (a row belongs to each distinct role it names)."""
    rows = responses.filter(answered("dev_type") & answered("ai_sent")).select(
        F.explode(F.array_distinct(tokens("dev_type"))).alias("dev_type"), "ai_sent"
    )
    counts = rows.groupBy("dev_type", "ai_sent").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("dev_type"))
    return counts.select(
        "dev_type", "ai_sent", "respondents", percent(F.col("respondents"), total).alias("percent")
    ).orderBy("dev_type", F.desc("respondents"), "ai_sent")


def remote_work_by_org_size(responses: DataFrame) -> DataFrame:
    """Work arrangement per organisation size, shares within each size."""
    d = distribution(responses.filter(answered("org_size")), "remote_work", by=["org_size"])
    return d.select(
        "org_size", "remote_work", F.col("rows").alias("respondents"),
        percent("rows", "group_rows").alias("percent"),
    ).orderBy("org_size", F.desc("respondents"), "remote_work")


def ai_threat_by_experience(responses: DataFrame) -> DataFrame:
    """Whether AI is seen as a threat to one's job, per answer to years of
    professional coding, as shares within each answer; years in natural order."""
    d = distribution(responses.filter(answered("years_code_pro")), "ai_threat", by=["years_code_pro"])
    return d.select(
        "years_code_pro", "ai_threat", F.col("rows").alias("respondents"),
        percent("rows", "group_rows").alias("percent"),
    ).orderBy(*natural_order("years_code_pro"), F.desc("respondents"), "ai_threat")


def purchase_influence_by_org_size(responses: DataFrame) -> DataFrame:
    """Influence on technology purchases per organisation size, as shares
    within each size: who decides what gets bought where."""
    d = distribution(responses.filter(answered("org_size")), "purchase_influence", by=["org_size"])
    return d.select(
        "org_size", "purchase_influence", F.col("rows").alias("respondents"),
        percent("rows", "group_rows").alias("percent"),
    ).orderBy("org_size", F.desc("respondents"), "purchase_influence")


def so_visit_by_age(responses: DataFrame) -> DataFrame:
    """How often each age group visits Stack Overflow, as shares within the
    age group."""
    d = distribution(responses.filter(answered("age")), "so_visit_freq", by=["age"])
    return d.select(
        "age", "so_visit_freq", F.col("rows").alias("respondents"),
        percent("rows", "group_rows").alias("percent"),
    ).orderBy("age", F.desc("respondents"), "so_visit_freq")


def tech_doc_by_role(responses: DataFrame) -> DataFrame:
    """Where each developer role looks for technical documentation: per role
    and documentation source, the respondents naming it (once per row, however
    often the cell repeats it) and their share of the role's answering rows.  A
    row belongs to each distinct role it names."""
    roles = responses.filter(answered("dev_type")).select(
        "tech_doc", F.explode(F.array_distinct(tokens("dev_type"))).alias("dev_type")
    )
    c = label_counts(roles, "tech_doc", by=["dev_type"])
    return c.select(
        "dev_type", F.col("label").alias("tech_doc"), "respondents",
        F.col("rows").alias("role_respondents"), percent("respondents", "rows").alias("percent"),
    ).orderBy("dev_type", F.desc("respondents"), "tech_doc")


PROFESSIONAL = "Professional"
LEARNER = "Learner"


def segment(main_branch: str = "main_branch") -> F.Column:
    """``Professional``, ``Learner`` or NULL from the main-branch answer."""
    return F.when(mentions(main_branch, "developer by profession"), F.lit(PROFESSIONAL)).when(
        mentions_any(main_branch, "student", "learning to code"), F.lit(LEARNER)
    )


def segment_language_gap(responses: DataFrame) -> DataFrame:
    """Language use of professionals against learners, label by label, with
    each segment's share of its answering rows and the gap between them."""
    seg = responses.withColumn("segment", segment()).filter(F.col("segment").isNotNull())
    c = label_counts(seg, "language_have_worked_with", by=["segment"])
    everything = Window.partitionBy()
    c = c.withColumn(
        "_d_pro", F.max(F.when(F.col("segment") == PROFESSIONAL, F.col("rows"))).over(everything)
    ).withColumn("_d_learn", F.max(F.when(F.col("segment") == LEARNER, F.col("rows"))).over(everything))
    per_label = c.groupBy("label").agg(
        F.coalesce(F.sum(F.when(F.col("segment") == PROFESSIONAL, F.col("respondents"))), F.lit(0)).cast("long").alias(
            "professional_users"
        ),
        F.coalesce(F.sum(F.when(F.col("segment") == LEARNER, F.col("respondents"))), F.lit(0)).cast("long").alias(
            "learner_users"
        ),
        F.max("_d_pro").alias("_d_pro"),
        F.max("_d_learn").alias("_d_learn"),
    )
    out = per_label.select(
        "label",
        "professional_users",
        "learner_users",
        percent("professional_users", F.coalesce("_d_pro", F.lit(0))).alias("professional_percent"),
        percent("learner_users", F.coalesce("_d_learn", F.lit(0))).alias("learner_percent"),
    )
    return out.withColumn(
        "gap", F.round(F.col("professional_percent") - F.col("learner_percent"), 2)
    ).orderBy(F.desc("gap"), "label")


def top_languages_by_country(responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used languages per country."""
    top = top_choice(responses.filter(answered("country")), "language_have_worked_with", by=["country"], k=k)
    return top.select(
        "country", F.col("rank").cast("int").alias("rank"), F.col("label").alias("Language"),
        F.col("mentions").alias("users"),
    ).orderBy("country", "rank")


def respondents_per_language_approx(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondent ids per language, with a HyperLogLog++
    sketch of relative standard deviation ``rsd`` per label."""
    tok = explode_choices(
        responses.filter(F.col("response_id").isNotNull()), "language_have_worked_with", keep=["response_id"]
    )
    agg = tok.groupBy("label").agg(F.approx_count_distinct("response_id", rsd).alias("distinct_ids"))
    return agg.select(F.col("label").alias("Language"), F.col("distinct_ids").cast("double").alias("distinct_ids")).orderBy(
        F.desc("distinct_ids"), "Language"
    )
