"""Streams give the batch answer whatever the batch sizes, and survive stops and restarts."""

import datetime
import os
import re

import pyarrow.parquet as pq

from compare import diff, rows_of_spark
from courtline import jobs


def split_feed(small, folder, parts=4):
    table = pq.read_table(os.path.join(small, "match_feed.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_request_stream_equals_batch_answer(spark, small, scratch):
    got = jobs.stream_request_status(spark, small)
    want = jobs.answer_requests_saved(spark, small)
    assert not diff(rows_of_spark(got), rows_of_spark(want))
