"""Streaming ingest and aggregates over files that arrive between restarts."""

from __future__ import annotations

from fixtures import HEADER, SAMPLE_CSV, SAMPLE_ROWS, write_files
from voltcensus.plans import reports
from voltcensus.sources.sinks import read_parquet, read_year_partitions
from voltcensus.sources.table import read_table
from voltcensus.streaming.file_arrivals import (
    start_city_counts,
    start_ingest,
    start_top_vehicle_per_postal_code,
    start_year_partitions,
)

names = HEADER.split(",")
ORDER = list(reversed(range(len(names))))
REORDERED_CSV = ",".join(names[i] for i in ORDER) + "\n" + "\n".join(
    ",".join(row.split(",")[i] for i in ORDER) for row in SAMPLE_ROWS[:2]
) + "\n"


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_and_aggregates_survive_restarts(spark, tmp_path):
    watch = str(tmp_path / "drop")
    table, ingest_ckpt = str(tmp_path / "table"), str(tmp_path / "ingest-ckpt")
    outputs = {name: str(tmp_path / name) for name in ("city", "years", "top")}
    checkpoints = {name: str(tmp_path / f"{name}-ckpt") for name in outputs}
    starters = {"city": start_city_counts, "years": start_year_partitions, "top": start_top_vehicle_per_postal_code}

    def run_all():
        start_ingest(spark, watch, table, ingest_ckpt, max_files_per_batch=1).awaitTermination()
        for name, start in starters.items():
            start(spark, table, outputs[name], checkpoints[name], state_partitions=3).awaitTermination()

    write_files(watch, {"first drop.csv": SAMPLE_CSV})
    run_all()
    assert read_table(spark, table).count() == 5
    write_files(watch, {"second.csv": REORDERED_CSV, "third.csv": HEADER + "\n"})
    run_all()
    run_all()  # a restart with nothing new changes nothing
    table_rows = read_table(spark, table)
    assert table_rows.count() == 7

    expected_city = _bag(reports.cars_per_city(table_rows))
    assert _bag(read_parquet(spark, outputs["city"])) == expected_city
    expected_years = _bag(reports.drop_null_year(reports.cars_per_model_year(table_rows)))
    assert _bag(read_year_partitions(spark, outputs["years"])) == expected_years
    assert _bag(read_parquet(spark, outputs["top"])) == _bag(reports.top_vehicle_per_postal_code(table_rows))


def test_replayed_batch_loads_nothing_twice(spark, tmp_path):
    import os

    watch, table, checkpoint = str(tmp_path / "drop"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    write_files(watch, {"first.csv": SAMPLE_CSV})
    start_ingest(spark, watch, table, checkpoint).awaitTermination()
    # Forget that the last batch committed, as after a stop between the write
    # and the commit record: the restart replays it with the same batch id.
    commits = os.path.join(checkpoint, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start_ingest(spark, watch, table, checkpoint).awaitTermination()
    assert read_table(spark, table).count() == 5


def test_state_partitions_leave_the_session_alone(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table = str(tmp_path / "table")
    write_files(str(tmp_path / "drop"), {"first.csv": SAMPLE_CSV})
    start_ingest(spark, str(tmp_path / "drop"), table, str(tmp_path / "i")).awaitTermination()
    start_city_counts(spark, table, str(tmp_path / "city"), str(tmp_path / "c"), state_partitions=2).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert read_parquet(spark, str(tmp_path / "city")).count() == 2


def test_no_file_is_lost_for_age_name_or_a_second_stream(spark, tmp_path):
    import os
    import time

    table, folders = str(tmp_path / "table"), [str(tmp_path / "north"), str(tmp_path / "south [2]")]
    for folder in folders:
        write_files(folder, {"new [1].csv": SAMPLE_CSV, "OLD.CSV": SAMPLE_CSV})
        month_ago = time.time() - 30 * 86_400
        os.utime(os.path.join(folder, "OLD.CSV"), (month_ago, month_ago))
    for n, folder in enumerate([folders[0], str(tmp_path / "south*")]):
        for _ in range(2):  # the second start finds nothing new
            start_ingest(spark, folder, table, str(tmp_path / f"ckpt-{n}"), max_files_per_batch=1).awaitTermination()
    assert read_table(spark, table).count() == 20


def test_aggregates_start_afresh_after_a_replace(spark, tmp_path):
    from voltcensus.plans.ingest import load

    table, drop = str(tmp_path / "table"), write_files(tmp_path / "drop", {"all.csv": SAMPLE_CSV})
    one = write_files(tmp_path / "one", {"one.csv": HEADER + "\n" + SAMPLE_ROWS[0] + "\n"})
    for mode, source, rows, dated in (("append", drop, 5, 4), ("replace", one, 1, 1), ("append", drop, 6, 5)):
        load(spark, source, table, mode=mode)
        for name, start in (("city", start_city_counts), ("years", start_year_partitions)):
            start(spark, table, str(tmp_path / name), str(tmp_path / f"{name}-ckpt"), state_partitions=2).awaitTermination()
        assert read_parquet(spark, str(tmp_path / "city")).selectExpr("sum(num_electric_cars)").first()[0] == rows
        assert read_year_partitions(spark, str(tmp_path / "years")).selectExpr("sum(num_cars)").first()[0] == dated


def test_arrived_files_are_read_together_and_shown_a_few_at_a_time(spark, tmp_path):
    import os

    from voltcensus.sources.table import load_ids, withdraw

    watch, table, checkpoint = str(tmp_path / "drop"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    write_files(watch, {f"{n}.csv": SAMPLE_CSV for n in range(5)})
    start_ingest(spark, watch, table, checkpoint, max_files_per_batch=2).awaitTermination()
    loads = load_ids(spark, table)
    commits = [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]
    assert (len(loads), commits) == (3, ["0"])
    # As after a stop between two of the loads: the restart adds only the one that is missing.
    assert withdraw(spark, table, [loads[1]]) == {loads[1]: 10}
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    start_ingest(spark, watch, table, checkpoint, max_files_per_batch=2).awaitTermination()
    assert sorted(load_ids(spark, table)) == sorted(loads)
    assert read_table(spark, table).count() == 25
