"""Reports over several yearly waves of the questionnaire.

Earlier waves named some technologies differently, so their labels are brought
under today's names first.  Respondent ids start again in every wave.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import answered, distinct_tokens, leading_number, percent

CURRENT_WAVE = 2026
FAMILIES = ["language", "database", "platform", "webframe", "new_collab_tools"]
USED, WANTED = "_have_worked_with", "_want_to_work_with"
TECHNOLOGY_COLUMNS = [family + side for family in FAMILIES for side in (USED, WANTED)]
PROFILE_COLUMNS = [
    "main_branch", "age", "ed_level", "years_code_pro", "dev_type", "org_size", "country", "converted_comp_yearly",
]

#: Questions whose mix of answers is matched, in this order.
WEIGHTED_QUESTIONS = ["age", "main_branch", "ed_level"]
WEIGHTING_ROUNDS = 100

#: Near-copies: least similarity in percent, and least answers in a set.
COPY_PERCENT, COPY_LABELS = 90, 10


def all_waves(past: DataFrame, responses: DataFrame, *columns: str) -> DataFrame:
    """``wave`` and ``columns`` of the earlier and the current answers."""
    current = responses.select(F.lit(CURRENT_WAVE).cast("long").alias("wave"), *columns)
    return past.select("wave", *columns).unionByName(current)


def combine_waves(past: DataFrame, responses: DataFrame, label_changes: DataFrame) -> DataFrame:
    """All waves in one table, a row for every stored row.  Technology answers are
    sorted lists of distinct labels under today's names, NULL if unanswered."""
    # The renamed labels of each family, as one row of maps.
    def renamed(family: str) -> Column:
        entry = F.when(F.col("family") == family, F.struct("old_label", "new_label"))
        return F.map_from_entries(F.collect_set(entry)).alias(f"_{family}")

    changes = label_changes.agg(*map(renamed, FAMILIES))

    def labels(column: str) -> Column:
        names = F.col("_" + column.removesuffix(USED).removesuffix(WANTED))
        today = F.transform(distinct_tokens(column), lambda label: F.coalesce(names[label], label))
        return F.when(answered(column), F.array_sort(F.array_distinct(today))).alias(column)

    rows = all_waves(past, responses, "response_id", *PROFILE_COLUMNS, *TECHNOLOGY_COLUMNS)
    return rows.join(F.broadcast(changes)).select(
        "wave", "response_id", *PROFILE_COLUMNS, *map(labels, TECHNOLOGY_COLUMNS)
    )


def technology_trends(combined: DataFrame) -> DataFrame:
    """Users and wanters of every technology in each wave that asked for its
    family, with their shares and the change in use since the wave before."""
    asked = combined.select("wave", F.explode(F.array(*(
        F.struct(F.lit(f).alias("family"), F.col(f + USED).alias("used"), F.col(f + WANTED).alias("wanted"))
        for f in FAMILIES
    ))).alias("a")).select("wave", "a.*")
    totals = asked.groupBy("family", "wave").agg(
        F.count("used").alias("used_rows"), F.count("wanted").alias("wanted_rows")
    ).filter("used_rows > 0")

    def named(side: str) -> Column:
        marks = F.lit(int(side == "used")).alias("u"), F.lit(int(side == "wanted")).alias("w")
        return F.coalesce(F.transform(side, lambda x: F.struct(x.alias("label"), *marks)), F.array())

    counts = (
        asked.select("family", "wave", F.explode(F.concat(named("used"), named("wanted"))).alias("n"))
        .groupBy("family", F.col("n.label").alias("label"), "wave")
        .agg(F.sum("n.u").alias("users"), F.sum("n.w").alias("wanters"))
    )
    every = counts.select("family", "label").distinct().join(totals, "family")
    before = Window.partitionBy("family", "label").orderBy("wave")
    change = F.round(F.col("used_percent") - F.lag("used_percent").over(before), 2)
    zero = F.lit(0).cast("long")
    return (
        every.join(counts, ["family", "label", "wave"], "left")
        .withColumns({"users": F.coalesce("users", zero), "wanters": F.coalesce("wanters", zero)})
        .withColumns({
            "used_percent": percent("users", "used_rows"), "wanted_percent": percent("wanters", "wanted_rows"),
        })
        .withColumn("used_change", F.when(F.lag("wave").over(before) == F.col("wave") - 1, change))
        .select("family", "label", "wave", "users", "wanters", "used_percent", "wanted_percent", "used_change")
        .orderBy("family", "label", "wave")
    )


def _rake(cells: pd.DataFrame) -> pd.DataFrame:
    """Weights of one wave's answer combinations, after iterative proportional
    fitting to the target counts in ``target_<question>``."""
    rows = cells["rows"].to_numpy(float)
    weight = np.ones(len(cells))
    targets = []
    for question in WEIGHTED_QUESTIONS:
        code, values = pd.factorize(cells[question], use_na_sentinel=False)
        target = np.zeros(len(values))
        target[code] = cells[f"target_{question}"]
        targets.append((code, target / target.sum()))
    for _ in range(WEIGHTING_ROUNDS):
        before = weight
        for code, target in targets:
            share = np.bincount(code, weight * rows)
            weight = weight * (target * share.sum() / share)[code]
        if np.array_equal(before, weight):
            break
    weight = weight * rows.sum() / (weight * rows).sum()
    return cells[["wave", *WEIGHTED_QUESTIONS, "rows"]].assign(weight=weight.round(6))


def wave_weights(past: DataFrame, responses: DataFrame) -> DataFrame:
    """A weight for every combination of age, profession and education in each
    earlier wave, so that the wave's mix of each equals the current one.

    Combinations with an answer that nobody gives today are left out.  One task
    fits a wave's combinations, whose number the questions' label lists bound.
    """
    cells = past.groupBy("wave", *WEIGHTED_QUESTIONS).agg(F.count(F.lit(1)).alias("rows"))
    for question in WEIGHTED_QUESTIONS:
        target = responses.groupBy(F.col(question).alias("_value")).agg(F.count(F.lit(1)).alias(f"target_{question}"))
        cells = cells.join(target, F.col(question).eqNullSafe(F.col("_value"))).drop("_value")
    answers = ", ".join(f"{question} string" for question in WEIGHTED_QUESTIONS)
    return cells.groupBy("wave").applyInPandas(_rake, f"wave long, {answers}, rows long, weight double")


def weighted_rows(past: DataFrame, weights: DataFrame) -> DataFrame:
    """The earlier rows that have a weight, with it."""
    w = weights.select(*(F.col(c).alias(f"_{c}") for c in ("wave", *WEIGHTED_QUESTIONS)), "weight")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("wave", *WEIGHTED_QUESTIONS)]
    return past.join(w, same).select(*past.columns, "weight")


def like_for_like_pay(past: DataFrame, responses: DataFrame) -> DataFrame:
    """Change of geometric mean pay since the wave before, per country, as it is
    and within roles, where each role weighs by its respondents of the later wave."""
    pay = leading_number("converted_comp_yearly")
    rows = (
        all_waves(past, responses, "country", "dev_type", "converted_comp_yearly")
        .filter(answered("country") & answered("dev_type") & answered("converted_comp_yearly"))
        .select("wave", "country", "dev_type", pay.alias("pay"))
        .filter((F.col("pay") > 0) & (F.col("pay") < float("inf")))
    )

    def since_last(by: list[str]) -> Column:
        """Change of the mean logarithm, NULL without rows in the wave before."""
        order = Window.partitionBy(*by).orderBy("wave")
        mean = F.col("logs") / F.col("n")
        return F.when(F.lag("wave").over(order) == F.col("wave") - 1, mean - F.lag(mean).over(order))

    roles = rows.groupBy("country", "dev_type", "wave").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("pay")).alias("logs"))
    roles = roles.withColumn("change", since_last(["country", "dev_type"]))
    countries = roles.groupBy("country", "wave").agg(
        F.sum("n").alias("n"),
        F.sum("logs").alias("logs"),
        (F.sum(F.col("n") * F.col("change")) / F.sum(F.when(F.col("change").isNotNull(), F.col("n")))).alias("alike"),
    )
    return (
        countries.withColumn("change", since_last(["country"]))
        .filter(F.col("change").isNotNull())
        .select(
            "country", "wave", F.col("n").alias("respondents"),
            F.exp("change").alias("pay_ratio"), F.exp("alike").alias("like_for_like_ratio"),
        )
        .orderBy("country", "wave")
    )


def copied_questionnaires(combined: DataFrame) -> DataFrame:
    """Pairs of respondents of one wave who share at least ``COPY_PERCENT`` of all
    technology answers that either gave.

    Respondents with equal answers are one set from the start, so that a group of
    copies is compared once.  Similar sets differ in few answers, so when the answers are
    dealt to two parts more than that, at least two parts are the same in both.  Only sets
    with two equal parts are compared, first by a bit pattern and then exactly; no similar
    pair is lost.  Respondents with fewer than ``COPY_LABELS`` answers are left out.
    """
    def answers(column: str) -> Column:
        mark = F.lit(f"{TECHNOLOGY_COLUMNS.index(column)}:")
        return F.coalesce(F.transform(column, lambda label: F.concat(mark, label)), F.array())

    people = (
        combined.filter(F.col("response_id").isNotNull())
        .select("wave", "response_id", F.explode(F.concat(*map(answers, TECHNOLOGY_COLUMNS))).alias("answer"))
        .groupBy("wave", "response_id")
        .agg(F.array_sort(F.collect_set(F.xxhash64("answer"))).alias("answers"))
        .filter(F.size("answers") >= COPY_LABELS)
    )
    sets = people.groupBy("wave", "answers").agg(F.min("response_id").alias("set"))
    members = people.join(sets, ["wave", "answers"]).select("wave", "set", "response_id")

    def differing(size: Column) -> Column:
        """Most answers in only one of two similar sets, of which the larger has ``size``."""
        return F.floor(2 * size * (100 - COPY_PERCENT) / (100 + COPY_PERCENT)).cast("int")

    # Each answer turns one bit over, so sets differ in no more bits than answers.
    one = F.lit(1).cast("long")
    bits = F.aggregate("answers", F.lit(0).cast("long"), lambda so_far, answer: so_far.bitwiseXOR(
        F.call_function("shiftleft", one, answer.bitwiseAND(63).cast("int"))
    ))
    # A set looks for others of its size or smaller, and for larger ones that may be similar.
    size = F.size("answers")
    most = F.sequence(differing(size), differing(F.floor(size * 100 / COPY_PERCENT)))
    parts = F.transform(F.sequence(F.lit(0), F.col("most") + 1), lambda part: F.xxhash64("wave", "most", part, F.filter(
        "answers", lambda answer: F.pmod(F.shiftright(answer, 6), F.col("most") + 2) == part
    )))
    two_parts = F.flatten(F.transform("parts", lambda part, i: F.transform(
        F.slice("parts", i + 2, F.size("parts")), lambda other: F.xxhash64(part, other)
    )))
    keyed = (
        sets.select("wave", "set", "answers", size.alias("size"), bits.alias("bits"), F.explode(most).alias("most"))
        .select("wave", "set", "size", "bits", "most", parts.alias("parts"))
        .select("wave", "set", "size", "bits", "most", F.explode(two_parts).alias("key"))
    )
    a, b = (keyed.select("wave", "most", "key", *(F.col(c).alias(f"{c}_{s}") for c in ("set", "size", "bits"))) for s in "ab")
    larger = F.greatest("size_a", "size_b")
    near = (
        (differing(larger) == F.col("most"))
        & (F.least("size_a", "size_b") * 100 >= larger * COPY_PERCENT)
        & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= F.col("most"))
    )
    pairs = a.join(b, ["wave", "most", "key"]).filter((F.col("set_a") < F.col("set_b")) & near).select("wave", "set_a", "set_b").distinct()
    for s in "ab":
        pairs = pairs.join(sets.select("wave", F.col("set").alias(f"set_{s}"), F.col("answers").alias(f"answers_{s}")), ["wave", f"set_{s}"])
    common = F.size(F.array_intersect("answers_a", "answers_b")).cast("long")
    alike = pairs.select(
        "wave", "set_a", "set_b", common.alias("common"), (F.size("answers_a") + F.size("answers_b") - common).alias("either")
    ).filter(F.col("common") * 100 >= F.col("either") * COPY_PERCENT)
    equal = sets.select("wave", F.col("set").alias("set_a"), F.col("set").alias("set_b"), *(size.cast("long").alias(c) for c in ("common", "either")))
    alike = alike.union(equal)
    for s in "ab":
        alike = alike.join(members.select("wave", F.col("set").alias(f"set_{s}"), F.col("response_id").alias(s)), ["wave", f"set_{s}"])
    return alike.filter((F.col("set_a") < F.col("set_b")) | (F.col("a") < F.col("b"))).select(
        "wave", F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "common", (F.col("common") / F.col("either")).alias("similarity")
    )


def rows_of_copies(combined: DataFrame, pairs: DataFrame) -> DataFrame:
    """All rows of the respondents in ``pairs``."""
    people = pairs.select("wave", F.explode(F.array("id_a", "id_b")).alias("response_id"))
    return combined.join(people.distinct(), ["wave", "response_id"], "left_semi")
