"""The standard questionnaire reports.

Each report takes the response table as a DataFrame and returns a lazy
DataFrame; nothing is collected.  Percentages are exact half-up roundings of
``100*n/d`` (see :func:`canvass.functions.percent`).

Missing answers follow each report's population: ``answered`` drops NULL and
``NA`` cells, ``present`` drops only NULL (so ``NA`` is a group or part of a
denominator), exactly as the report text says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import (
    answered,
    leading_integer,
    leading_number,
    mentions,
    mentions_any,
    natural_order,
    percent,
    present,
    round_half_up,
)
from canvass.operators.choices import (
    choices_by_segment,
    count_responses,
    cross_choices,
    distribution,
    explode_choices,
    label_counts,
    rate,
    share_of_side,
    side_by_side,
    top_choice,
    top_combinations,
)
from canvass.operators.stats import exact_median, text_bucket
from canvass.sources.schema import STACK_COLUMNS

PROFESSIONAL = "developer by profession"
LEARNER_MARKERS = ("student", "learning to code")
FULL_TIME = "Employed, full-time"


def _professional(df: DataFrame) -> DataFrame:
    return df.filter(mentions("main_branch", PROFESSIONAL))


def _learners(df: DataFrame) -> DataFrame:
    return df.filter(mentions_any("main_branch", *LEARNER_MARKERS))


# --- overall summary ---------------------------------------------------------


def total_responses(responses: DataFrame) -> DataFrame:
    """Number of rows carrying a respondent id (repeats count)."""
    return count_responses(responses)


def top_countries(responses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with the most respondent ids; NULL and ``NA`` are
    ordinary groups, ties by country ascending with NULL last."""
    counts = count_responses(responses, by=["country"])
    return counts.orderBy(F.desc("responses"), F.asc_nulls_last("country")).limit(k).select(
        "responses", "country"
    )


def full_time_rate(responses: DataFrame) -> DataFrame:
    """Rows whose employment is exactly full-time, as a share of rows with any
    employment cell (``NA`` included)."""
    r = rate(responses, F.col("employment") == F.lit(FULL_TIME), present("employment"))
    return r.select(F.col("hits").alias("total_employed"), percent("hits", "base").alias("Perc_emp"))


def javascript_rate(responses: DataFrame) -> DataFrame:
    """Rows naming JavaScript anywhere in the language cell (any case), as a
    share of rows with a language cell (``NA`` included)."""
    col = "language_have_worked_with"
    r = rate(responses, mentions(col, "javascript"), present(col))
    return r.select(F.col("hits").alias("JS_user"), percent("hits", "base").alias("JS_perc"))


def account_rate(responses: DataFrame) -> DataFrame:
    """Rows answering exactly ``Yes`` to the account item, as a share of rows
    with the item present (``NA`` included)."""
    r = rate(responses, F.col("so_account") == F.lit("Yes"), present("so_account"))
    return r.select(F.col("hits").alias("user_acc"), percent("hits", "base").alias("acc_per"))


def javascript_rate_by_country(responses: DataFrame) -> DataFrame:
    """Per country (``NA`` is a country): JavaScript users, the base of rows
    with a language cell, and the share."""
    col = "language_have_worked_with"
    agg = (
        responses.filter(present("country"))
        .groupBy("country")
        .agg(
            F.count_if(mentions(col, "javascript")).alias("JS_user"),
            F.count_if(present(col)).alias("base"),
        )
    )
    return agg.select("country", "JS_user", "base", percent("JS_user", "base").alias("JS_perc")).orderBy(
        "country"
    )


# --- roles, technologies -------------------------------------------------------


def top_role_by_country(responses: DataFrame) -> DataFrame:
    """Most frequent developer-role token per country; ``NA`` stays as a
    country and as a token, ties by role ascending."""
    top = top_choice(responses.filter(present("country")), "dev_type", by=["country"], k=1, missing="null")
    return top.select(
        "country",
        F.col("label").alias("Most_Common_DevType"),
        F.col("mentions").alias("CountPerDevType"),
    ).orderBy("country")


def database_usage(responses: DataFrame) -> DataFrame:
    """Databases used last year: token occurrences and their share of the
    rows that answered the item (shares can sum above 100)."""
    c = label_counts(responses, "database_have_worked_with")
    return c.select(
        F.col("label").alias("DatabaseName"),
        F.col("mentions").alias("users"),
        percent("mentions", "rows").alias("percentage"),
    ).orderBy(F.desc("users"), "DatabaseName")


def admired_vs_desired(responses: DataFrame, k: int = 10) -> DataFrame:
    """Web frameworks by share of desire beside their share of admiration; each
    share uses its own side's mention total, absent labels get 0."""
    s = side_by_side(
        responses, {"admired": "webframe_admired", "desired": "webframe_want_to_work_with"}
    )
    out = s.select(
        F.col("label").alias("Technology"),
        share_of_side("admired_count", "admired_total").alias("Admired_Percent"),
        share_of_side("desired_count", "desired_total").alias("Desired_Percent"),
    )
    return out.orderBy(F.desc("Desired_Percent"), F.desc("Admired_Percent"), "Technology").limit(k)


def ai_tools_by_segment(responses: DataFrame) -> DataFrame:
    """Admired AI tools counted for professionals and for everyone else (NULL
    branch included among the learners)."""
    counts = choices_by_segment(
        responses,
        "ai_search_dev_admired",
        [(mentions("main_branch", PROFESSIONAL), "Professional")],
        "Learners",
        segment="User_Type",
    )
    return counts.select(
        F.col("label").alias("AI_Tool"), "User_Type", F.col("mentions").alias("Count")
    ).orderBy(F.desc("Count"), "AI_Tool", "User_Type")


def role_by_employment(responses: DataFrame) -> DataFrame:
    """Pairs of role and employment tokens within each row, with each pair's
    share of all pairs of its role."""
    c = cross_choices(responses, "dev_type", "employment", missing="null")
    return c.select(
        F.col("row_label").alias("DevRole"),
        F.col("col_label").alias("EmploymentType"),
        F.col("pairs").alias("Count"),
        percent("pairs", "row_pairs").alias("Percentage_Per_Role"),
    ).orderBy("DevRole", F.desc("Count"), "EmploymentType")


def top_tech_stacks(responses: DataFrame, k: int = 10) -> DataFrame:
    """Most common whole technology stacks among rows mentioning full-time work."""
    ft = responses.filter(mentions("employment", "full-time"))
    top = top_combinations(ft, STACK_COLUMNS, k=k, name="Tech_Stack")
    return top.select("Tech_Stack", F.col("rows").alias("Users")).orderBy(F.desc("Users"), "Tech_Stack")


def tech_stacks_by_country(responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common whole stacks of full-time workers per country."""
    ft = responses.filter(mentions("employment", "full-time") & answered("country"))
    top = top_combinations(ft, STACK_COLUMNS, by=["country"], k=k, name="Tech_Stack")
    return top.select(
        "country", F.col("rank").cast("int").alias("rank"), "Tech_Stack", F.col("rows").alias("Users")
    ).orderBy("country", "rank")


# --- pay ----------------------------------------------------------------------


def _pay_population(responses: DataFrame) -> DataFrame:
    v = leading_number("comp_total")
    return responses.filter(present("country")).select("country", "comp_total", v.alias("value")).filter(
        F.col("value") > 0
    )


def salary_by_country(responses: DataFrame) -> DataFrame:
    """Mean and exact median (numeric order) of positive reported pay per
    country, no currency conversion."""
    pop = _pay_population(responses)
    out = exact_median(pop, ["country"], F.col("value"), with_summary=True)
    return out.select(
        "country",
        round_half_up("mean").alias("Average_Salary"),
        round_half_up("median").alias("Median_Salary"),
    ).orderBy(F.desc("Average_Salary"), "country")


def salary_by_country_text_order(responses: DataFrame) -> DataFrame:
    """Like :func:`salary_by_country`, but the median picks the middle rows
    after ordering the pay answers as text (binary order)."""
    pop = _pay_population(responses)
    out = exact_median(
        pop, ["country"], F.col("comp_total"), value=leading_number, bucket=text_bucket, with_summary=True
    )
    return out.select(
        "country",
        round_half_up("mean").alias("Average_Salary"),
        round_half_up("median").alias("Median_Salary"),
    ).orderBy(F.desc("Average_Salary"), "country")


def top_paying_countries(responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest mean positive reported pay."""
    pop = _pay_population(responses)
    mean = pop.groupBy("country").agg(round_half_up(F.avg("value")).alias("AvgSalary"))
    return mean.orderBy(F.desc("AvgSalary"), "country").limit(k)


# --- education ------------------------------------------------------------------


def professional_education(responses: DataFrame) -> DataFrame:
    """Education of professional developers, with shares of those answering."""
    d = distribution(_professional(responses), "ed_level")
    return d.select(
        "ed_level", F.col("rows").alias("Count"), percent("rows", "group_rows").alias("Percentage")
    ).orderBy(F.desc("Count"), "ed_level")


def learning_by_age(responses: DataFrame) -> DataFrame:
    """Ways of learning to code per age group (``NA`` is an age group), each
    as a share of its age group's mentions."""
    c = label_counts(responses.filter(present("age")), "learn_code", by=["age"])
    return c.select(
        "age",
        F.col("label").alias("Learning_Method"),
        F.col("mentions").alias("Respondent_Count"),
        percent("mentions", "group_mentions").alias("Percentage"),
    ).orderBy("age", F.desc("Respondent_Count"), "Learning_Method")


def learning_methods(responses: DataFrame) -> DataFrame:
    """All ways of learning to code with their share of all mentions."""
    c = label_counts(responses, "learn_code")
    return c.select(
        F.col("label").alias("Learning_Method"),
        F.col("mentions").alias("Respondent_Count"),
        percent("mentions", "group_mentions").alias("Percentage"),
    ).orderBy(F.desc("Respondent_Count"), "Learning_Method")


def online_resources_top10(responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` online resources most used to learn coding."""
    c = label_counts(responses, "learn_code_online")
    return (
        c.select(
            F.col("label").alias("Learning_Method"),
            F.col("mentions").alias("Respondent_Count"),
            percent("mentions", "group_mentions").alias("Percentage"),
        )
        .orderBy(F.desc("Respondent_Count"), "Learning_Method")
        .limit(k)
    )


def _years_distribution(responses: DataFrame, column: str, label: str) -> DataFrame:
    d = distribution(responses, column)
    return d.select(
        F.col(column).alias(label),
        F.col("rows").alias("Developer_Count"),
        percent("rows", "group_rows").alias("Percentage"),
    ).orderBy(*natural_order(label))


def years_coding(responses: DataFrame) -> DataFrame:
    """Distribution of total years of coding, in natural order."""
    return _years_distribution(responses, "years_code", "Experience_Overall")


def years_coding_pro(responses: DataFrame) -> DataFrame:
    """Distribution of years of coding as a job, in natural order."""
    return _years_distribution(responses, "years_code_pro", "Pro_Experience")


def over_15_years_rate(responses: DataFrame) -> DataFrame:
    """Share of answered rows whose years of coding start with a number above
    15 or mention 'or more'."""
    where = (leading_integer("years_code") > 15) | mentions("years_code", "or more")
    r = rate(responses, where, answered("years_code"))
    return r.select(percent("hits", "base").alias("Percentage_More_Than_15"))


# --- technology ----------------------------------------------------------------


def learner_languages(responses: DataFrame) -> DataFrame:
    """Languages used by students and people learning to code, by mentions."""
    c = label_counts(_learners(responses), "language_have_worked_with")
    return c.select(F.col("label").alias("method"), F.col("mentions").alias("user_count")).orderBy(
        F.desc("user_count"), "method"
    )


def learner_languages_top5(responses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` languages most used by learners."""
    return learner_languages(responses).limit(k)


def professional_ides(responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` editors and IDEs most used by professional developers."""
    c = label_counts(_professional(responses), "new_collab_tools_have_worked_with")
    return (
        c.select(F.col("label").alias("tools_tech"), F.col("mentions").alias("user_count"))
        .orderBy(F.desc("user_count"), "tools_tech")
        .limit(k)
    )


def os_personal_vs_work(responses: DataFrame) -> DataFrame:
    """Operating systems for personal and professional use side by side."""
    s = side_by_side(
        responses, {"personal": "op_sys_personal_use", "professional": "op_sys_professional_use"}
    )
    return s.select(
        F.col("label").alias("Operating_System"),
        F.col("personal_count").alias("Personal_Users"),
        share_of_side("personal_count", "personal_total").alias("Personal_Percent"),
        F.col("professional_count").alias("Professional_Users"),
        share_of_side("professional_count", "professional_total").alias("Professional_Percent"),
    ).orderBy(F.desc("Professional_Users"), F.desc("Personal_Users"), "Operating_System")


def language_have_vs_want(responses: DataFrame) -> DataFrame:
    """Languages used last year beside languages wanted next year."""
    s = side_by_side(
        responses, {"have": "language_have_worked_with", "want": "language_want_to_work_with"}
    )
    return s.select(
        F.col("label").alias("Language"),
        "have_count",
        share_of_side("have_count", "have_total").alias("have_percent"),
        "want_count",
        share_of_side("want_count", "want_total").alias("want_percent"),
    ).orderBy(F.desc("have_count"), "Language")


# --- work -----------------------------------------------------------------------


def organization_size(responses: DataFrame) -> DataFrame:
    """Respondents by organisation size, with shares of those answering."""
    d = distribution(responses, "org_size")
    return d.select(
        F.col("org_size").alias("Organization_Size"),
        F.col("rows").alias("users"),
        percent("rows", "group_rows").alias("Percentage"),
    ).orderBy(F.desc("users"), "Organization_Size")


def employment_by_country(responses: DataFrame) -> DataFrame:
    """Whole employment answers per country, shares within the country."""
    d = distribution(responses.filter(answered("country")), "employment", by=["country"])
    return d.select(
        "country",
        "employment",
        F.col("rows").alias("Respondent_Count"),
        percent("rows", "group_rows").alias("Percentage"),
    ).orderBy("country", F.desc("Respondent_Count"), "employment")


def employment_labels_by_country(responses: DataFrame) -> DataFrame:
    """Employment labels per country: rows holding each label and their share
    of the country's answering rows."""
    c = label_counts(responses.filter(answered("country")), "employment", by=["country"])
    return c.select(
        "country",
        F.col("label").alias("employment"),
        "respondents",
        percent("respondents", "rows").alias("Percentage"),
    ).orderBy("country", F.desc("respondents"), "employment")


# The 24 reports of the standard set, in presentation order.
STANDARD_REPORTS = {
    "total_responses": total_responses,
    "top_countries": top_countries,
    "full_time_rate": full_time_rate,
    "javascript_rate": javascript_rate,
    "account_rate": account_rate,
    "top_role_by_country": top_role_by_country,
    "database_usage": database_usage,
    "admired_vs_desired": admired_vs_desired,
    "salary_by_country": salary_by_country,
    "top_paying_countries": top_paying_countries,
    "ai_tools_by_segment": ai_tools_by_segment,
    "role_by_employment": role_by_employment,
    "top_tech_stacks": top_tech_stacks,
    "professional_education": professional_education,
    "learning_by_age": learning_by_age,
    "learning_methods": learning_methods,
    "years_coding": years_coding,
    "years_coding_pro": years_coding_pro,
    "over_15_years_rate": over_15_years_rate,
    "learner_languages": learner_languages,
    "professional_ides": professional_ides,
    "os_personal_vs_work": os_personal_vs_work,
    "organization_size": organization_size,
    "employment_by_country": employment_by_country,
}
