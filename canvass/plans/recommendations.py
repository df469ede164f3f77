"""Languages that respondents don't use yet but would probably like to work with.

For every language a linear model predicts who wants to take it up from the
technologies a respondent names elsewhere in the questionnaire. One pass over the
training rows counts how often any two labels are named together, which is all that
a least-squares fit needs. The counts' size is that of the questionnaire's label
lists squared, whatever the number of respondents.

Respondents whose id is a multiple of five are held out: what languages they want or
admire reaches neither the model nor their own recommendations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions import answered, distinct_tokens
from canvass.operators.current import current_rows
from canvass.plans.models import held_out
from canvass.session import cut_lineage
from canvass.sources.schema import ANSWER_COLUMNS

USED, WANTED = "language_have_worked_with", "language_want_to_work_with"

#: Questions whose labels tell about a respondent's taste.
SIGN_COLUMNS = [
    c for c in ANSWER_COLUMNS if c.endswith(("_have_worked_with", "_want_to_work_with")) and c != WANTED
]

#: A sign that every respondent has; its weight is how wanted a language is at large.
EVERYONE = "everyone"

#: Weight of the penalty on large coefficients, in respondents.
SHRINKAGE = 1000.0


def language_taste(responses: DataFrame) -> DataFrame:
    """``response_id``, the languages ``used`` and ``wanted``, and ``signs``, every
    technology label named outside the language wishes, for every current respondent."""

    def labels(c: str) -> Column:
        return F.when(answered(c), distinct_tokens(c)).otherwise(F.array().cast("array<string>"))

    def signs(c: str) -> Column:
        return F.transform(labels(c), lambda label: F.concat(F.lit(f"{c}="), label))

    return current_rows(responses).select(
        "response_id",
        labels(USED).alias("used"),
        labels(WANTED).alias("wanted"),
        F.concat(F.array(F.lit(EVERYONE)), *map(signs, SIGN_COLUMNS)).alias("signs"),
    )


def _solved(spark: SparkSession, system: np.ndarray, wishes: np.ndarray) -> np.ndarray:
    """The weights that solve ``system`` for each column of ``wishes``. Tasks share the
    columns. Solving in the driver's process can hang, as threads of its linear algebra
    library do not survive that Spark was started from there."""
    shared = spark.sparkContext.broadcast((system, wishes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, columns = shared.value
            weights = np.linalg.solve(matrix, columns[:, batch["id"].to_numpy()])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(list(weights.T))], ["id", "weights"])

    found = spark.range(wishes.shape[1]).mapInArrow(run, "id bigint, weights array<double>").orderBy("id").collect()
    return np.array([weights for _, weights in found]).T


@dataclass
class LanguageTaste:
    """Weights (signs by languages) of the models of all languages."""

    signs: list[str]
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, taste: DataFrame, shrinkage: float = SHRINKAGE) -> LanguageTaste:
        """From the rows of ``language_taste`` that may be learned from."""

        def vocabulary(c: str) -> list[str]:
            found = taste.select(F.explode(c).alias("label")).distinct().orderBy("label").collect()
            return [label for (label,) in found]

        languages, signs = vocabulary("wanted"), vocabulary("signs")
        if not languages:
            return cls(signs, [], np.zeros((len(signs), 0)))
        counted = taste.withColumn("new", F.array_except("wanted", "used"))
        for c, labels in (("signs", signs), ("new", languages)):
            model = CountVectorizerModel.from_vocabulary(labels, inputCol=c, outputCol=f"_{c}")
            counted = model.setBinary(True).transform(counted)
        both = VectorAssembler(inputCols=["_signs", "_new"], outputCol="row").transform(counted).select("row")
        together = RowMatrix(MLUtils.convertVectorColumnsFromML(both, "row")).computeGramianMatrix().toArray()
        n = len(signs)
        penalty = np.full(n, shrinkage)
        penalty[signs.index(EVERYONE)] = 0
        return cls(signs, languages, _solved(taste.sparkSession, together[:n, :n] + np.diag(penalty), together[:n, n:]))

    def most_wanted(self, taste: DataFrame) -> LanguageTaste:
        """A model that likes everyone the same languages: those most rows want."""
        counts = dict(taste.select(F.explode("wanted").alias("label")).groupBy("label").count().collect())
        return LanguageTaste([EVERYONE], self.languages, np.array([[float(counts.get(x, 0)) for x in self.languages]]))

    def table(self, spark: SparkSession) -> DataFrame:
        """The weights as rows of ``sign``, ``language`` and ``weight``."""
        rows = [
            (sign, language, float(weight))
            for sign, row in zip(self.signs, self.weights)
            for language, weight in zip(self.languages, row)
        ]
        return spark.createDataFrame(rows, "sign string, language string, weight double")


def _named(cells: pa.Array, labels: pa.Array) -> np.ndarray:
    """A row for each cell with ones at the labels that it holds."""
    made = np.zeros((len(cells), len(labels)), np.float32)
    row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy(zero_copy_only=False))
    place = pc.index_in(cells.flatten(), labels)
    known = place.is_valid().to_numpy(zero_copy_only=False)
    made[row[known], place.drop_null().to_numpy()] = 1
    return made


def recommend(taste: DataFrame, model: LanguageTaste, k: int = 5) -> DataFrame:
    """``response_id``, ``rank`` (from 1) and ``language``: the ``k`` best languages that
    each respondent doesn't use, or all of them if fewer are left."""
    signs, languages = pa.array(model.signs, pa.string()), pa.array(model.languages, pa.string())
    weights = model.weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _named(batch["signs"], signs) @ weights
            score[_named(batch["used"], languages) > 0] = -np.inf
            best = np.argsort(-score, 1, kind="stable")[:, :k]
            row, rank = np.nonzero(np.take_along_axis(score, best, 1) > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch["response_id"].take(pa.array(row)), pa.array(rank + 1, pa.int32()), languages.take(pa.array(best[row, rank]))],
                ["response_id", "rank", "language"],
            )

    return taste.select("response_id", "used", "signs").mapInArrow(run, "response_id bigint, rank int, language string")


def hit_rate(recommended: DataFrame, taste: DataFrame, k: int = 5) -> float | None:
    """Of the languages that respondents want and don't use, at most ``k`` each, the
    share that was recommended to them. None if nobody wants a new language."""
    lists = recommended.groupBy("response_id").agg(F.collect_set("language").alias("recommended"))
    new = taste.select("response_id", F.array_except("wanted", "used").alias("new"))
    hits, possible = (
        new.join(lists, "response_id", "left")
        .agg(F.sum(F.size(F.array_intersect("new", "recommended"))), F.sum(F.least(F.size("new"), F.lit(k))))
        .first()
    )
    return (hits or 0) / possible if possible else None


def recommend_languages(responses: DataFrame, k: int = 5) -> tuple[DataFrame, LanguageTaste, dict[str, float | None]]:
    """Recommendations for every current respondent, the fitted model, and over the
    held-out respondents its ``hit_rate`` beside that of the languages most wanted."""
    taste = cut_lineage(language_taste(responses))
    training, test = taste.filter(~held_out()), taste.filter(held_out())
    model = LanguageTaste.fit(training)
    quality = {
        "held_out": hit_rate(recommend(test, model, k), test, k),
        "most_wanted": hit_rate(recommend(test, model.most_wanted(training), k), test, k),
    }
    return recommend(taste, model, k), model, quality
