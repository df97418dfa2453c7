"""Late deliveries over a stream of made-up arrivals, with a restart after every day or two."""

from __future__ import annotations

import collections
import datetime as dt
import re

from voltcensus.streaming.delivery_watch import read_delivery_watch, start_delivery_watch

SCHEMA = "file_name string, arrived_at timestamp"


def _expected(rows):
    days = collections.defaultdict(list)
    for name, moment in rows:
        late, found = 0, re.search(r"(?<!\d)\d{8}(?!\d)", name)
        try:
            late = (moment.date() - dt.datetime.strptime(found[0], "%Y%m%d").date()).days if found else 0
        except ValueError:
            pass
        days[moment.date()].append(max(late, 0))
    return {day: (len(late), sum(x > 0 for x in late), max(late)) for day, late in days.items()}


def test_final_state_equals_a_count_over_everything(spark, tmp_path):
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    waves = [
        [("ev_drop_20250301_000001.csv", at(1, 0)), ("ev_drop_20250228_000002.csv", at(1, 23, 59)), ("ev_drop_20240101_000003.csv", at(2, 0))],
        [("no date.csv", at(2, 1)), ("ev_drop_20250230_000004.csv", at(2, 5)), ("ev_drop_20250305_000005.csv", at(2, 6))],
        [("ev_drop_20250302_000006.csv", at(4, 12)), ("ev_drop_20250304_000007.csv", at(4, 23, 59))],
        [("ev_drop_19990101_000008.csv", at(9, 3))],
    ]
    drop, output, checkpoint = (str(tmp_path / name) for name in ("drop", "output", "checkpoint"))
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(drop)
        query = start_delivery_watch(spark.readStream.schema(SCHEMA).parquet(drop), output, checkpoint)
        query.awaitTermination()
    got = {r.arrival_date: tuple(r)[1:] for r in read_delivery_watch(spark, output).collect()}
    assert got == _expected([row for wave in waves for row in wave])
    # Days that are over keep no state: only the last one is left.
    spark.createDataFrame([("late.csv", at(9, 4))], SCHEMA).coalesce(1).write.mode("append").parquet(drop)
    query = start_delivery_watch(spark.readStream.schema(SCHEMA).parquet(drop), output, checkpoint)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert {r.files for r in read_delivery_watch(spark, output).where("arrival_date = '2025-03-09'").collect()} == {2}
