"""Streams over small tables that the tests write."""

from pyspark.sql import functions as F

from canvass.operators.current import current_rows
from canvass.sources.schema import RESPONSES_SCHEMA, UPLOAD_LINES_SCHEMA
from canvass.sources.schema import ANSWER_COLUMNS
from canvass.streaming import ingest, live

UPLOAD_FIELD_COUNT = 1 + len(ANSWER_COLUMNS)


def _responses(spark, rows):
    """Made-up answers: id, day of submission, country."""
    made = spark.createDataFrame(rows, "response_id long, day int, country string")
    time = F.timestamp_seconds(F.col("day") * 86400)
    known = {"response_id": F.col("response_id"), "country": F.col("country"), "submitted_at": time, "loaded_at": time}
    return made.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RESPONSES_SCHEMA.fields])


def test_dedupe_stream_keeps_every_respondent_and_the_latest_row(spark, tmp_path):
    first = _responses(spark, [(1, 40, "A"), (2, 1, "B"), (2, 1, "B"), (None, 3, "C")])
    second = _responses(spark, [(2, 30, "D"), (3, 2, "E"), (1, 5, "old")])
    arrivals = str(tmp_path / "arrivals")
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(arrivals)
        stream = live.read_response_stream(spark, arrivals)
        live.dedupe_by_id_stream(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    found = live.deduped_rows(spark, str(tmp_path / "out"))
    assert sorted((r.response_id, r.country) for r in found.collect()) == [(1, "A"), (2, "D"), (3, "E")]
    assert found.exceptAll(current_rows(first.union(second))).isEmpty()


def _file(name, ids):
    header = ",".join(f"Q{i}" for i in range(UPLOAD_FIELD_COUNT))
    return [(name, 1, header), *((name, n, f"{i}" + ",x" * (UPLOAD_FIELD_COUNT - 1)) for n, i in enumerate(ids, 2))]


def test_finishing_twice_keeps_what_the_first_finish_loaded(spark, tmp_path):
    arrivals, target = str(tmp_path / "arrivals"), str(tmp_path / "target")
    for lines in (_file("a", [1, 2]), _file("b", [10])):
        spark.createDataFrame(lines, UPLOAD_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        ingest.ingest_uploads(spark, ingest.read_upload_stream(spark, arrivals), target).awaitTermination()
        ingest.finish(spark, target)
    assert sorted(r.response_id for r in ingest.loaded_rows(spark, target).collect()) == [1, 2, 10]
