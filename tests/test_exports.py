"""The exported files themselves: every value, and the order of the summaries."""

import csv
import glob
import os

from tripcast.plans import star
from tripcast.plans.star import STAR_TABLES, star_table
from tripcast.settings import prepare_session
from tests.compare import normalise


def read_csv(folder):
    """Header and rows of an export, part by part, as text."""
    header, rows = None, []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as lines:
            own, *data = csv.reader(lines)
        assert header in (None, own)
        header, rows = own, rows + data
    return header, rows


def as_text(value):
    if value is None:
        return ""
    if hasattr(value, "isoformat"):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return value




def test_star_export_holds_every_value(spark, tables_small, scratch):
    written = {r.table_name: r.rows_written for r in star.export_star_schema_csv(spark, tables_small, scratch).collect()}
    assert set(written) == set(STAR_TABLES)
    for name in STAR_TABLES:
        table = star_table(spark, tables_small, name)
        header, rows = read_csv(os.path.join(scratch, f"{name}.csv"))
        assert header == table.columns and len(rows) == written[name]
        numbers = [i for i, (_, kind) in enumerate(table.dtypes) if kind in ("bigint", "int", "double")]
        typed = [[float(v) if i in numbers and v != "" else v for i, v in enumerate(row)] for row in rows]
        stored = [[float(v) if i in numbers and v is not None else as_text(v) for i, v in enumerate(row)] for row in table.collect()]
        assert normalise(typed) == normalise(stored)


def test_partitioned_tables_are_written_without_a_sort(spark, scratch):
    """A sort would keep all rows of a task's input in memory."""
    prepare_session(spark)
    spark.sql(f"CREATE TABLE months_apart (id BIGINT, month STRING) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/months_apart'")
    try:
        plan = spark.sql("EXPLAIN INSERT OVERWRITE months_apart SELECT id, string(id % 6) FROM range(100)").first()[0]
        assert "WriteFiles" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE months_apart")


def test_summaries_are_exported_in_order(spark, tables_small, scratch):
    zones = {r.PULocationID: r.total_trip for r in star.zone_trip_summary(spark, tables_small, scratch).collect()}
    header, rows = read_csv(os.path.join(scratch, "total_trips_per_zone.csv"))
    assert header == ["PULocationID", "total_trip"]
    assert [(int(z), int(n)) for z, n in rows] == sorted(zones.items())

    boroughs = {r.borough: r.total_trip for r in star.borough_trip_summary(spark, tables_small, scratch).collect()}
    header, rows = read_csv(os.path.join(scratch, "total_trips_per_borough.csv"))
    assert header == ["borough", "total_trip"]
    busiest_first = sorted(boroughs.items(), key=lambda b: (-b[1], b[0] is None, b[0] or ""))
    assert [(b, int(n)) for b, n in rows] == [(b or "", n) for b, n in busiest_first]
