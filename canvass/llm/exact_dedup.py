"""Groups of equal texts, found by comparing lists of chunk identifiers.

Texts are cut where their content says so, at the end of a sentence or line, so
that a passage that several texts share gives the same chunks in each. Every
different chunk gets an identifier. A document is from then on known by its recipe,
the ordered list of its chunks' identifiers, which takes about one percent of the
text's size. Two texts are equal if their recipes are.

Recipes tell texts apart only if no two chunks share an identifier. That is
verified: all different chunks are moved once, each next to those with the same
identifier, and compared. Text moves at no other time, and copies of a chunk are
dropped in the task that reads them.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from canvass.llm.tables import documents

#: Characters in a chunk. It ends with the first of the marks after the least number,
#: or has the largest number of characters where no mark comes.
LEAST_CHUNK, LARGEST_CHUNK, MARKS = 512, 8192, r".!?\n"

_CHUNK = rf"(?s).{{{LEAST_CHUNK - 1},{LARGEST_CHUNK - 1}}}?[{MARKS}]|.{{1,{LARGEST_CHUNK}}}"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def chunks(text: Column) -> Column:
    """The text's chunks in order. Put together, they are the text again."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def identifier(chunk: Column, attempt: int) -> Column:
    """128 bits for a chunk, as two numbers. Each attempt gives others."""
    return F.array(*[F.xxhash64(F.lit(2 * attempt + half), chunk) for half in range(2)])


def recipes(texts: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """``texts`` with ``recipe`` added, the list of its chunks' identifiers. Where two
    different chunks share one, all identifiers are made anew."""
    for attempt in count():
        different = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
        shared = different.groupBy(identify(F.col("chunk"), attempt).alias("id")).count().filter("count > 1")
        if shared.isEmpty():
            recipe = F.transform(chunks(F.col("text")), lambda chunk: identify(chunk, attempt))
            return texts.withColumn("recipe", F.flatten(recipe))


def equal_texts(docs: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``keep_id``, the largest id
    among the rows of equal text, ``group_size``, their number, ``kept``, whether it
    is the row that stays, and ``text_sha256`` of the text.

    Upper and lower case A-Z count as equal, and a null text as an empty one. Rows of
    equal text and equal id are one row delivered again: both are marked as kept. A
    row without an id stays only if no equal text has an id.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    listed = recipes(texts, identify).select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256")).checkpoint()
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("n > 1")
    # Most rows of a large group may meet in one task here; Spark splits such a join.
    return (
        listed.join(groups, "recipe", "left")
        .withColumn("keep_id", F.coalesce("last", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("n", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id.
    Rows without an id stay, as nothing tells them apart."""
    dropped = equal_texts(docs).filter("not kept").select(F.col("doc_id").alias("dropped_id"), "text_sha256")
    same_text = F.sha2(lower_ascii(docs["text"]), 256) == dropped["text_sha256"]
    return docs.join(dropped, (docs["doc_id"] == dropped["dropped_id"]) & same_text, "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all stored documents."""
    return equal_texts(documents(spark, data_dir))
