"""Data-quality and shape reports over the response table.

These run before the analytical reports: how answers are missing, where
respondents stopped, which rows failed the attention item, how dirty the
multi-select cells are, and how submissions arrived over time.  Every report
is one scan followed by small aggregates; wide per-column profiles are one
global aggregate whose single row is then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import answered, distinct_tokens, percent, tokens
from canvass.functions.answers import MISSING_TEXT
from canvass.operators.choices import label_counts, unpivot_columns
from canvass.operators.current import row_digest
from canvass.operators.normalize import normalize_answers
from canvass.sources.schema import ANSWER_COLUMNS, MATRIX_FAMILIES, MULTI_SELECT_COLUMNS

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def multi_select_long(responses: DataFrame, keep=("response_id",)) -> DataFrame:
    """``keep..., question, cell`` for every multi-select column, answered cells only."""
    return _multi_select_cells(responses, keep).filter(answered("cell"))


def _multi_select_cells(responses: DataFrame, keep) -> DataFrame:
    narrow = responses.select(*keep, *MULTI_SELECT_COLUMNS)
    return unpivot_columns(narrow, MULTI_SELECT_COLUMNS, keep=keep)


def choice_tokens(responses: DataFrame) -> DataFrame:
    """Long token table: one row per selected label of every answered
    multi-select cell, with its 0-based position.  Repeated rows are kept and
    a NULL respondent id stays NULL."""
    long = multi_select_long(responses)
    return long.select(
        "response_id", "question", F.posexplode(tokens("cell")).alias("position", "label")
    ).select("response_id", "question", F.col("position").cast("int").alias("position"), "label")


def choice_counts_all_columns(responses: DataFrame) -> DataFrame:
    """Label frequencies of every multi-select question in one job: mentions,
    rows holding the label, and their share of the question's answering rows."""
    long = multi_select_long(responses, keep=())
    c = label_counts(long, "cell", by=["question"])
    return c.select(
        "question", "label", "mentions", "respondents",
        percent("respondents", "rows").alias("percent"),
    ).orderBy("question", F.desc("respondents"), "label")


def _matrix_counts(responses: DataFrame) -> DataFrame:
    """``family, label, have, want, admired, kept`` over every matrix family."""
    empty = F.array().cast("array<string>")
    fam = F.array(
        *[
            F.struct(
                F.lit(name).alias("family"),
                F.col(f"{p}_have_worked_with").alias("h"),
                F.col(f"{p}_want_to_work_with").alias("w"),
                F.col(f"{p}_admired").alias("a"),
            )
            for name, p in MATRIX_FAMILIES.items()
        ]
    )

    def labels(c):
        return F.when(answered(c), F.array_distinct(tokens(c))).otherwise(empty)

    sets = responses.select(F.inline(fam)).select(
        "family", labels("h").alias("H"), labels("w").alias("W"), labels("a").alias("A")
    )
    # One array per row: used, wanted, admired, then used-and-wanted labels;
    # a token's position tells which part it came from.
    tagged = sets.select(
        "family",
        F.size("H").alias("_h"),
        (F.size("H") + F.size("W")).alias("_w"),
        (F.size("H") + F.size("W") + F.size("A")).alias("_a"),
        F.posexplode(F.concat("H", "W", "A", F.array_intersect("H", "W"))).alias("_pos", "label"),
    )
    p = F.col("_pos")
    counts = tagged.groupBy("family", "label").agg(
        F.count_if(p < F.col("_h")).alias("have"),
        F.count_if((p >= F.col("_h")) & (p < F.col("_w"))).alias("want"),
        F.count_if((p >= F.col("_w")) & (p < F.col("_a"))).alias("admired"),
        F.count_if(p >= F.col("_a")).alias("kept"),
    )
    return counts


def matrix_have_want_admired(responses: DataFrame) -> DataFrame:
    """Per technology of each matrix question: rows that used it, want it,
    admire it, and users who also want to keep using it."""
    return _matrix_counts(responses).select(
        "family", "label", "have", "want", "admired", "kept",
        percent("kept", "have").alias("retention_percent"),
    ).orderBy("family", F.desc("have"), "label")


def admired_retention_by_family(responses: DataFrame) -> DataFrame:
    """Retention per technology and per matrix family, technologies ranked.

    Retention is the share of a technology's users (rows that worked with it)
    who also want to keep working with it.  The family figure pools every
    technology of the family, so each (row, technology) use counts once.
    Technologies nobody used are left out.  ``rank`` orders a family's
    technologies by retention, then by users, then by name.
    """
    used = _matrix_counts(responses).filter(F.col("have") > 0)
    family = Window.partitionBy("family")
    ranked = used.select(
        "family", "label", "have", "kept",
        percent("kept", "have").alias("retention_percent"),
        F.sum("have").over(family).alias("family_have"),
        F.sum("kept").over(family).alias("family_kept"),
    )
    order = family.orderBy(F.desc("retention_percent"), F.desc("have"), F.asc("label"))
    return ranked.select(
        "family",
        F.row_number().over(order).alias("rank"),
        "label", "have", "kept", "retention_percent",
        "family_have", "family_kept",
        percent("family_kept", "family_have").alias("family_retention_percent"),
    ).orderBy("family", "rank")


def missingness_profile(responses: DataFrame) -> DataFrame:
    """NULL, ``NA`` and answered cells of every answer column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in ANSWER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) == F.lit(MISSING_TEXT)).alias(f"{c}__na"))
    wide = responses.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__na").alias("na_count"),
            )
            for c in ANSWER_COLUMNS
        ]
    )
    long = wide.select("_rows", F.inline(rows))
    return long.select(
        "column",
        "null_count",
        "na_count",
        (F.col("_rows") - F.col("null_count") - F.col("na_count")).alias("answered_count"),
        percent(F.col("_rows") - F.col("null_count") - F.col("na_count"), "_rows").alias(
            "answered_percent"
        ),
    )


def breakoff_points(responses: DataFrame) -> DataFrame:
    """How many rows have each answer column as their last answered one."""
    last = F.greatest(
        *[F.when(answered(c), F.lit(i + 1)) for i, c in enumerate(ANSWER_COLUMNS)]
    )
    names = F.array(F.lit("(none)"), *[F.lit(c) for c in ANSWER_COLUMNS])
    ends = responses.select(F.coalesce(last, F.lit(0)).alias("position"))
    counts = ends.groupBy("position").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.element_at(names, F.col("position") + 1).alias("column"),
        F.col("position").cast("int").alias("position"),
        "rows",
        percent(F.col("rows"), total).alias("rows_percent"),
    ).orderBy("position")


ATTENTION_ANSWER = "Apples"


def attention_failed(responses: DataFrame) -> F.Column:
    """True for rows that answered the attention item with another label."""
    return answered("attention_check") & (F.col("attention_check") != F.lit(ATTENTION_ANSWER))


def attention_check_failures(responses: DataFrame) -> DataFrame:
    """Failed attention items per country (NULL and ``NA`` are groups)."""
    agg = responses.groupBy("country").agg(
        F.count_if(attention_failed(responses)).alias("failed"),
        F.count_if(answered("attention_check")).alias("answered"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "country", "failed", "answered", "rows", percent("failed", "answered").alias("failed_percent")
    ).orderBy(F.desc("failed"), F.asc_nulls_last("country"))


def token_hygiene_report(responses: DataFrame) -> DataFrame:
    """Malformed multi-select cells per question: stray delimiters, empty
    tokens, padded tokens and repeated labels.  A question that nobody answered
    has a row of zeros."""
    cell = F.when(answered("cell"), F.col("cell"))
    long = _multi_select_cells(responses, keep=()).select("question", cell.alias("cell"))
    raw = F.split(F.regexp_replace("cell", r";\z", ""), ";", -1)
    t = tokens("cell")
    flags = long.select(
        "question",
        "cell",
        F.col("cell").endswith(";").alias("trailing"),
        F.col("cell").startswith(";").alias("leading"),
        F.array_contains(t, "").alias("empty"),
        F.exists(raw, lambda x: x != F.trim(x)).alias("padded"),
        (F.size(F.array_distinct(t)) < F.size(t)).alias("repeated"),
    )
    return flags.groupBy("question").agg(
        F.count("cell").alias("answered_cells"),
        F.count_if("trailing").alias("trailing_delimiter"),
        F.count_if("leading").alias("leading_delimiter"),
        F.count_if("empty").alias("empty_token"),
        F.count_if("padded").alias("padded"),
        F.count_if("repeated").alias("repeated_label"),
    ).orderBy("question")


def label_case_variants(responses: DataFrame) -> DataFrame:
    """Labels that differ only in letter case within a question."""
    long = multi_select_long(responses, keep=())
    tok = long.select("question", F.explode(tokens("cell")).alias("label"))
    per_spelling = tok.groupBy("question", "label").agg(F.count(F.lit(1)).alias("n"))
    groups = per_spelling.groupBy("question", F.lower("label").alias("folded")).agg(
        F.array_sort(F.collect_list("label")).alias("spellings"),
        F.sum("n").alias("mentions"),
    )
    return groups.filter(F.size("spellings") >= 2).orderBy("question", "folded")


def selection_count_distribution(responses: DataFrame) -> DataFrame:
    """Per multi-select question: how many rows picked 0, 1, 2, ... distinct labels."""
    long = multi_select_long(responses, keep=())
    sel = long.select("question", F.size(distinct_tokens("cell")).cast("int").alias("selections"))
    counts = sel.groupBy("question", "selections").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("question"))
    return counts.select(
        "question", "selections", "respondents", percent(F.col("respondents"), total).alias("percent")
    ).orderBy("question", "selections")


def daily_submissions(responses: DataFrame) -> DataFrame:
    """Submissions per UTC day with a running total."""
    days = responses.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "rows", F.sum("rows").over(running).alias("cumulative_rows"))


def utc_week_start(ts: str) -> F.Column:
    """Monday of the UTC week holding a timestamp."""
    days = F.unix_date(utc_day(ts))
    # Day 4 of the Unix calendar, 1970-01-05, was a Monday.
    return F.date_from_unix_date(days - F.pmod(days - F.lit(4), F.lit(7)))


def answer_drift_by_week(responses: DataFrame) -> DataFrame:
    """Label shares of every multi-select question per UTC submission week.

    ``rows`` counts the rows answering the question in the week and
    ``respondents`` those holding the label; ``percent`` is their share, so a
    label's rows over consecutive weeks show how answers drift while the
    survey is open.
    """
    weeks = responses.select(utc_week_start("submitted_at").alias("week_start"), *MULTI_SELECT_COLUMNS)
    long = unpivot_columns(weeks, MULTI_SELECT_COLUMNS, keep=["week_start"]).filter(answered("cell"))
    c = label_counts(long, "cell", by=["question", "week_start"])
    return c.select(
        "question", "week_start", "label", "respondents", "rows",
        percent("respondents", "rows").alias("percent"),
    ).orderBy("question", "week_start", F.desc("respondents"), "label")


def late_arrivals(responses: DataFrame) -> DataFrame:
    """Rows loaded more than a day after submission, per submission day."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("submitted_at")) / F.lit(float(MICROS_PER_HOUR))
    rows = responses.select(utc_day("submitted_at").alias("day"), delay.alias("delay"))
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > 24).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )
    return agg.select(
        "day", "rows", "late_rows", percent("late_rows", "rows").alias("late_percent"), "max_delay_hours"
    ).orderBy("day")


def resubmitted_ids(responses: DataFrame) -> DataFrame:
    """Respondent ids seen with more than one distinct row."""
    rows = responses.filter(F.col("response_id").isNotNull())
    versions = rows.select("response_id", "submitted_at", row_digest(responses).alias("_digest")).dropDuplicates()
    agg = versions.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return agg.filter(F.col("versions") >= 2).orderBy("response_id")


def survey_ease_by_length(responses: DataFrame) -> DataFrame:
    """How easy respondents found the questionnaire, per verdict on its
    length, as shares within each length verdict: a check on whether length
    is what makes the questionnaire feel hard."""
    rows = responses.filter(answered("survey_length") & answered("survey_ease"))
    counts = rows.groupBy("survey_length", "survey_ease").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("survey_length"))
    return counts.select(
        "survey_length", "survey_ease", "respondents", percent(F.col("respondents"), total).alias("percent")
    ).orderBy("survey_length", F.desc("respondents"), "survey_ease")


def _fold(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, "[_ ]", ""))


def codebook_column_map(codebook: DataFrame, answer_columns=ANSWER_COLUMNS) -> DataFrame:
    """Codebook metadata for every answer column, matched on folded names:
    an exact match first, else the longest matrix prefix.

    The codebook is a fixed-size question list, so every step here works on
    a few hundred rows; prefixes are matched with an equi-join on each
    prefix of the folded column name.
    """
    spark = codebook.sparkSession
    names = [("check" if c == "attention_check" else c.replace("_", "").lower(), c) for c in answer_columns]
    cols = spark.createDataFrame(names, "folded string, column string")
    prefixes = cols.select(
        "column",
        "folded",
        F.explode(F.sequence(F.lit(1), F.length("folded"))).alias("plen"),
    ).select("column", "folded", "plen", F.substring("folded", 1, F.col("plen")).alias("key"))
    book = codebook.dropDuplicates(["qname"]).select(
        _fold(F.col("qname")).alias("key"), "qid", "qname", "question", "type", "selector"
    )
    matches = prefixes.join(book, "key").withColumn(
        "matched_by",
        F.when(F.col("plen") == F.length("folded"), F.lit("exact")).when(
            F.col("type") == F.lit("Matrix"), F.lit("prefix")
        ),
    ).filter(F.col("matched_by").isNotNull())
    best = Window.partitionBy("column").orderBy(
        F.when(F.col("matched_by") == "exact", 0).otherwise(1), F.desc("plen"), "qname"
    )
    chosen = matches.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
    out = cols.join(chosen.drop("folded"), "column", "left")
    return out.select("column", "qid", "qname", "question", "type", "selector", "matched_by")


# Answer columns read as numbers by the cleaned table.
INTEGER_ANSWERS = ("years_code", "years_code_pro", "work_exp")
NUMBER_ANSWERS = ("comp_total", "converted_comp_yearly")
SCORE_ANSWERS = {"job_sat": (0, 10)}


def normalized_responses(responses: DataFrame) -> DataFrame:
    """The response table with ``NA`` turned into NULL in every text answer,
    years as integers, pay as numbers and job satisfaction as a 0-10 score."""
    numeric = set(INTEGER_ANSWERS) | set(NUMBER_ANSWERS) | set(SCORE_ANSWERS)
    text = [c for c in ANSWER_COLUMNS if c not in numeric]
    return normalize_answers(
        responses, nullify=text, integers=INTEGER_ANSWERS, numbers=NUMBER_ANSWERS, scores=SCORE_ANSWERS
    )
