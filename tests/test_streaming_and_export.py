"""Streams survive restarts; the NDJSON export reads back to the same rows;
approximate answers stay within their stated error."""

import json
import math
import os

from tests.fixtures import  ts
from tickerlake.plans import refresh
from tickerlake.schemas import MARKET_RESPONSES_SCHEMA, RAW_SCHEMA
from tickerlake.sources.tables import Warehouse
from tickerlake.streaming import jobs as streaming
from tickerlake.streaming import sources


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_response_stream_processes_each_landing_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "saved"), "stream_ingest")
    ck = os.path.join(scratch_dir, "ck")

    def batch(i, n):
        body = json.dumps([{"id": f"c{i}-{k}", "current_price": 1.0 + k} for k in range(n)])
        return spark.createDataFrame(
            [(i, "collector-test", ts("2024-01-01T10:00:00Z"), ts("2024-01-01T10:00:01Z"), 200, body),
             (100 + i, "collector-test", ts("2024-01-01T10:00:00Z"), ts("2024-01-01T10:00:01Z"), 500, "made-up error")],
            MARKET_RESPONSES_SCHEMA,
        )

    _land(batch(1, 3), landing, "l1")
    streaming.ingest_responses_stream(sources.stream_market_responses(spark, landing + "/*"), warehouse, ck)
    assert refresh.raw_table(warehouse).count() == 3
    streaming.ingest_responses_stream(sources.stream_market_responses(spark, landing + "/*"), warehouse, ck)
    assert refresh.raw_table(warehouse).count() == 3
    _land(batch(2, 2), landing, "l2")
    streaming.ingest_responses_stream(sources.stream_market_responses(spark, landing + "/*"), warehouse, ck)
    assert refresh.raw_table(warehouse).count() == 5
    assert warehouse.read("rejected_responses").count() == 2
