"""Tests for Python worker memory usage on executors. All texts are synthetic."""

import pyarrow as pa
import pytest

from corpus_pipeline import encode_pieces
from pumpjack.llm import frames, quality

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_long_texts(spark, n_rows):
    return spark.range(0, n_rows, numPartitions=1).selectExpr(
        "id as doc_id", "repeat(string(id % 10), 65536) as text"
    )


@pytest.mark.parametrize("own_limit, most", [(None, 2**22), (2**18, 2**18)])
def test_stage_limits_arrow_batch_size_unless_already_configured(
    spark, own_limit, most
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(MAX_BATCH_BYTES_KEY, own_limit)
    docs = make_long_texts(session, 256)
    encode_pieces(session, docs, "")
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [n for (n,) in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 256 and max(batch_sizes) <= most // 65536 + 1


def test_each_task_releases_memory(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        frames, "release_memory", lambda: release_count.add(1), raising=False
    )
    mapped_df = frames.map_texts(
        make_long_texts(spark, 6).repartition(3),
        lambda: lambda texts: [[1] * len(texts)],
        "n long",
    )
    assert (len(mapped_df.collect()), release_count.value) == (6, 3)


def test_quality_filter_plan_has_single_arrow_udf_node(spark):
    docs = make_long_texts(spark, 2).selectExpr("*", "'en' as lang")
    filtered_df = quality.drop_low_quality(
        docs, docs.selectExpr("doc_id", "1 as quality")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
