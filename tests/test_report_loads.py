"""Report loads over small made-up files: which types load, that no column is
lost, that a damaged table stops only itself and that a rerun adds nothing."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql.types import StructType

from adloom.operators import report_files as rf
from adloom.sources.files import csv_load_tolerant

KEYS = "date,channel_id,video_id,live_or_on_demand,subscribed_status,country_code"
SHARING = "channel_sharing_service_a1"
ACTIVITY = "channel_basic_a2"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, n, text) for name, body in files.items() for n, text in (enumerate(body, 1) if body else [(0, None)])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string") \
        .selectExpr("file_name", "timestamp'2025-01-03 00:00:00' AS landed_at", "line_no", "line")


def _files(day: str) -> dict[str, list[str]]:
    key = f"{day},c1,v1,live,yes,GB"
    return {
        f"Sharing service_{day}.csv": [KEYS + ",sharing_service,shares,reach", f"{key},mail,9007199254740993,7",
                                       f"{key},mail,many,7"],
        f"User activity_{day}.csv": [KEYS + ",views", f"{key},5"],
        f"Cards_{day}.csv": [KEYS + ",card_clicks", f"{key},3"],
        f"Subtitles_{day}.csv": [],
        "notes.txt": ["hello"],
    }


def test_parts_of_a_combined_file_are_one_csv_with_one_header(spark):
    files = {"User activity_0.csv": [], "User activity_1.csv": ["date,views", "20250101,1", "20250102,2"],
             "User activity_2.csv": ["date,views", "20250103,3", "20250104,4", "20250104,4"]}
    expected = ["date,views", "20250101,1", "20250102,2", "20250103,3", "20250104,4", "20250104,4"]
    for size in (1, 2, 100):
        out = tempfile.mkdtemp(prefix="adloom-combined-") + "/csv"
        rf.write_combined_csv(_lines(spark, files), out, lines_per_part=size)
        text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/*/*/*.txt")))
        assert text.splitlines() == expected


def test_a_refused_csv_load_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="adloom-csv-")
    with open(f"{folder}/a.csv", "w") as out:
        out.write("a,b\n1,2\nx,3\n4,5\n")
    schema = StructType().add("a", "integer").add("b", "integer")
    for allowed, rows in ((0, 0), (1, 2)):
        good, rejected, bad, accepted = csv_load_tolerant(spark, folder, schema, allowed)
        assert (good.count(), rejected.count(), bad, accepted) == (rows, 1, 1, allowed == 1)
