"""Pay and experience reports.

Pay answers are text; their number is the leading decimal number of the
text (:func:`canvass.functions.leading_number`), and only values above 0
enter a population.  Medians are exact and computed without buffering a
group (:func:`canvass.operators.stats.exact_median`); approximate quantiles
use Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import (
    answered,
    leading_integer,
    leading_number,
    mentions,
    natural_order,
    percent,
    round_half_up,
    tokens,
    whole_number,
)
from canvass.operators.choices import top_choice
from canvass.operators.stats import exact_median, join_on_groups

#: Slices of ids that the rows of one country are joined in.
SPREAD = 32


def usd_population(responses: DataFrame, keep=("country",), group="country") -> DataFrame:
    """Rows with ``group`` answered and a positive dollar-converted pay ``usd``."""
    v = leading_number("converted_comp_yearly")
    return (
        responses.filter(answered(group) & answered("converted_comp_yearly"))
        .select(*keep, v.alias("usd"))
        .filter(F.col("usd") > 0)
    )


def _median_and_summary(pop: DataFrame, by, v: str) -> DataFrame:
    return exact_median(pop, by, F.col(v), with_summary=True)


def pay_by_country_usd(responses: DataFrame) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of dollar pay per country."""
    pop = usd_population(responses)
    s = _median_and_summary(pop, ["country"], "usd")
    return s.select(
        "country",
        F.col("n").alias("respondents"),
        round_half_up("mean").alias("mean_usd"),
        round_half_up("median").alias("median_usd"),
        F.col("min").alias("min_usd"),
        F.col("max").alias("max_usd"),
    ).orderBy(F.desc("median_usd"), "country")


def pay_by(responses: DataFrame, keys) -> DataFrame:
    """Count, mean and exact median of dollar pay per combination of ``keys``;
    every key must be answered and the pay positive."""
    keys = list(keys)
    usd = leading_number("converted_comp_yearly")
    given = answered("converted_comp_yearly")
    for k in keys:
        given = given & answered(k)
    pop = responses.filter(given).select(*keys, usd.alias("usd")).filter(F.col("usd") > 0)
    s = _median_and_summary(pop, keys, "usd")
    return s.select(
        *keys,
        F.col("n").alias("respondents"),
        round_half_up("mean").alias("mean_usd"),
        round_half_up("median").alias("median_usd"),
    )


def pay_by_org_size(responses: DataFrame) -> DataFrame:
    """Dollar pay per organisation size and work arrangement."""
    return pay_by(responses, ["org_size", "remote_work"]).orderBy("org_size", "remote_work")


def pay_by_ed_level(responses: DataFrame) -> DataFrame:
    """Dollar pay per highest education level, best paid median first."""
    return pay_by(responses, ["ed_level"]).orderBy(F.desc("median_usd"), "ed_level")


def pay_by_industry(responses: DataFrame) -> DataFrame:
    """Dollar pay per industry, best paid median first."""
    return pay_by(responses, ["industry"]).orderBy(F.desc("median_usd"), "industry")


def pay_by_years_pro(responses: DataFrame) -> DataFrame:
    """Mean and median dollar pay per answer to years of professional coding,
    numbered in the natural order of the answers."""
    pop = usd_population(responses, keep=("years_code_pro",), group="years_code_pro")
    s = _median_and_summary(pop, ["years_code_pro"], "usd")
    order = Window.orderBy(F.octet_length("years_code_pro"), "years_code_pro")
    return s.select(
        "years_code_pro",
        F.col("n").alias("respondents"),
        round_half_up("mean").alias("mean_usd"),
        round_half_up("median").alias("median_usd"),
        F.row_number().over(order).alias("sort_rank"),
    ).orderBy("sort_rank")


def currency_code(c: str) -> F.Column:
    """The currency text before its first tab or space, trimmed of spaces."""
    return F.trim(F.regexp_extract(F.col(c), r"^([^\t ]*)", 1))


def currency_pay_summary(responses: DataFrame) -> DataFrame:
    """Per currency: median local pay, median dollar pay and the median ratio
    of local to dollar pay.

    The three measures are stacked into one ``(code, measure)`` column so a
    single histogram pass and shuffle yields all three medians, instead of
    one scan and shuffle per measure.
    """
    local = leading_number("comp_total")
    usd = leading_number("converted_comp_yearly")
    pop = responses.filter(answered("currency")).select(
        currency_code("currency").alias("code"), local.alias("local"), usd.alias("usd")
    )
    base = pop.groupBy("code").agg(F.count(F.lit(1)).alias("respondents"))
    pos_local = F.when(F.col("local") > 0, F.col("local"))
    pos_usd = F.when(F.col("usd") > 0, F.col("usd"))
    measures = {"local": pos_local, "usd": pos_usd, "ratio": pos_local / pos_usd}
    stacked = pop.select(
        "code",
        F.explode(F.array(*(F.struct(F.lit(m).alias("m"), v.alias("v")) for m, v in measures.items()))).alias("s"),
    ).select("code", "s.m", "s.v")
    med = exact_median(stacked, ["code", "m"], F.col("v"))
    wide = med.groupBy("code").agg(
        F.max(F.when(F.col("m") == "local", F.col("n"))).alias("local_n"),
        F.max(F.when(F.col("m") == "local", F.col("median"))).alias("median_local"),
        F.max(F.when(F.col("m") == "usd", F.col("n"))).alias("usd_n"),
        F.max(F.when(F.col("m") == "usd", F.col("median"))).alias("median_usd"),
        F.max(F.when(F.col("m") == "ratio", F.col("median"))).alias("median_ratio"),
    )
    out = join_on_groups(base, wide, ["code"])
    return out.select(
        "code",
        "respondents",
        F.coalesce("local_n", F.lit(0).cast("long")).alias("local_n"),
        round_half_up("median_local").alias("median_local"),
        F.coalesce("usd_n", F.lit(0).cast("long")).alias("usd_n"),
        round_half_up("median_usd").alias("median_usd"),
        round_half_up("median_ratio", 6).alias("median_ratio"),
    ).orderBy(F.desc("respondents"), "code")


def pay_quantiles_approx(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of dollar pay per country.

    The sketch is mergeable and bounded in size per group, so a country with
    a third of all rows costs one small buffer per task; its rank error is
    at most ``1/accuracy`` of the group size.
    """
    pop = usd_population(responses)
    q = F.percentile_approx("usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = pop.groupBy("country").agg(F.count(F.lit(1)).alias("respondents"), q.alias("q"))
    return agg.select(
        "country",
        "respondents",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
    ).orderBy("country")


def country_pay_outliers(responses: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose dollar pay is above ``factor`` times or below one
    ``factor``-th of their country's exact median.

    The medians are repeated for ``SPREAD`` slices of ids, so that the rows of a
    large country are joined by many tasks.
    """
    pop = usd_population(responses.filter(F.col("response_id").isNotNull()), keep=("response_id", "country"))
    med = exact_median(pop, ["country"], F.col("usd"), name="country_median").drop("n")
    sliced = pop.withColumn("_slice", F.pmod(F.xxhash64("response_id"), F.lit(SPREAD)).cast("int"))
    medians = med.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    flagged = sliced.join(medians, ["country", "_slice"]).filter(
        (F.col("usd") > F.col("country_median") * factor) | (F.col("usd") < F.col("country_median") / factor)
    )
    return flagged.select(
        "response_id", "country", "usd", "country_median", (F.col("usd") / F.col("country_median")).alias("ratio")
    )


def experience_by_role(responses: DataFrame) -> DataFrame:
    """Respondents, mean and exact median years of professional coding per
    developer role token (each row counts once per distinct role it names)."""
    rows = responses.filter(answered("dev_type") & answered("years_code_pro")).select(
        F.explode(F.array_distinct(tokens("dev_type"))).alias("dev_type"),
        leading_integer("years_code_pro").cast("double").alias("years"),
    )
    s = _median_and_summary(rows, ["dev_type"], "years")
    return s.select(
        "dev_type",
        F.col("n").alias("respondents"),
        round_half_up("mean").alias("mean_years"),
        round_half_up("median").alias("median_years"),
    ).orderBy(F.desc("respondents"), "dev_type")


def jobsat_by(responses: DataFrame, group: str) -> DataFrame:
    """Job satisfaction per answer to ``group``: rows scoring a whole number
    from 0 to 10, their mean score and the share scoring 8 or more.

    Count, sum and conditional count are combined map-side, so one hot answer
    shuffles one partial row per task, not its rows.
    """
    js = whole_number("job_sat", 0, 10)
    rows = responses.filter(answered(group)).select(group, js.alias("js")).filter(F.col("js").isNotNull())
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("js").alias("mean"),
        F.count_if(F.col("js") >= 8).alias("high"),
    )
    return agg.select(
        group, "respondents", round_half_up("mean").alias("mean_jobsat"),
        percent("high", "respondents").alias("share_high"),
    )


def jobsat_by_remote_work(responses: DataFrame) -> DataFrame:
    """Job satisfaction per work arrangement: mean score and share scoring 8+."""
    return jobsat_by(responses, "remote_work").orderBy("remote_work")


def jobsat_by_org_size(responses: DataFrame) -> DataFrame:
    """Job satisfaction per organisation size: whether people in small or
    large organisations score their job higher."""
    return jobsat_by(responses, "org_size").orderBy("org_size")


def jobsat_by_years_pro(responses: DataFrame) -> DataFrame:
    """Job satisfaction per answer to years of professional coding, in
    natural order of the years."""
    return jobsat_by(responses, "years_code_pro").orderBy(*natural_order("years_code_pro"))


def country_profile(responses: DataFrame) -> DataFrame:
    """One row per country: size, distinct ids, share of professionals,
    median dollar pay and the favourite language."""
    rows = responses.filter(answered("country"))
    base = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_distinct("response_id").alias("distinct_ids"),
        F.count_if(mentions("main_branch", "developer by profession")).alias("_pro"),
    )
    med = exact_median(usd_population(rows), ["country"], F.col("usd"), name="median_usd").drop("n")
    top = top_choice(rows, "language_have_worked_with", by=["country"], k=1).select(
        "country", F.col("label").alias("top_language")
    )
    out = join_on_groups(join_on_groups(base, med, ["country"]), top, ["country"])
    return out.select(
        "country",
        "respondents",
        "distinct_ids",
        percent("_pro", "respondents").alias("professional_percent"),
        round_half_up("median_usd").alias("median_usd"),
        "top_language",
    ).orderBy(F.desc("respondents"), "country")
