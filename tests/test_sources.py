"""Round trips of the file and table sources and sinks, written to fresh
temporary folders and read back."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from adloom.sources import files, tables


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="adloom-src-"), name)


def test_list_columns_round_trip(spark):
    # Made-up video rows: multi-line text, doubled quotes, emoji and empty lists.
    schema = StructType([StructField("title", StringType()), StructField("description", StringType()),
                         StructField("hashtags", ArrayType(StringType())),
                         StructField("comments", ArrayType(StringType()))])
    rows = [("Line one", 'He said "hi"\nsecond line, with comma', ["a", "b"], []),
            ("🎓 exam", "", [], ['nice "video"', "ok\r\nthanks"])]
    df = spark.createDataFrame(rows, schema)
    path = fresh("digest")
    files.write_list_csv(df, path)
    back = files.read_list_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_tolerant_budget(spark):
    path = fresh("in")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as fh:
        fh.write("id,name\n1,x\n2,y\nthree,z\n4,w,extra\n")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    good, rejected, bad, accepted = files.csv_load_tolerant(spark, path, schema, max_bad=2)
    assert (bad, accepted) == (2, True)
    assert sorted(r.id for r in good.collect()) == [1, 2]
    _, _, bad1, accepted1 = files.csv_load_tolerant(spark, path, schema, max_bad=1)
    assert (bad1, accepted1) == (2, False)


def test_csv_typed_fails_fast(spark):
    path = fresh("typed")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as fh:
        fh.write("x,y\n1,a\nbad,b\n")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    with pytest.raises(Exception):
        files.csv_scan_typed(spark, path, schema).collect()


def test_table_sinks(spark):
    path = fresh("table")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    audit = tables.table_append(df, path).first()
    assert (audit.rows_added, audit.target_rows, audit.target_columns) == (5, 5, 2)
    audit = tables.table_append(df.limit(2), path).first()
    assert (audit.rows_added, audit.target_rows) == (2, 7)
    tables.table_overwrite(df.limit(1), path)
    assert spark.read.parquet(path).count() == 1
    created = fresh("created")
    schema = StructType([StructField("id", StringType()), StructField("v", StringType())])
    tables.table_create(df, created, schema)
    assert spark.read.parquet(created).schema == schema
    with pytest.raises(Exception):
        tables.table_create(df, created, schema)


def test_clone_keeps_columns_and_comments(spark):
    source = fresh("source")
    commented = StructType([StructField("id", LongType(), True, {"comment": "row id"})])
    spark.createDataFrame([(1,)], commented).write.parquet(source)
    target = fresh("clone")
    tables.clone_table_schema(spark, source, target)
    cloned = spark.read.parquet(target)
    assert cloned.count() == 0
    assert cloned.schema["id"].metadata.get("comment") == "row id"


def test_csv_export_reads_back(spark):
    path = fresh("export")
    df = spark.createDataFrame([(1, 'a "quoted", text')], "id long, t string")
    files.csv_export(df, path)
    back = spark.read.option("header", True).option("escape", '"').schema(df.schema).csv(path)
    assert back.collect() == df.collect()


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master, self._conf, self.checkpoint = master, conf, None

    def getCheckpointDir(self):
        return self.checkpoint

    def getConf(self):
        return _Conf(self._conf)

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    # A stand-in for a cluster session: only the calls shared_dir makes.
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)
        self.conf = _Conf(conf)


def test_shared_dir_requires_a_shared_folder_on_a_cluster():
    import pytest
    from adloom.session import shared_dir
    with pytest.raises(ValueError):
        shared_dir(_Session("yarn", {}))
    named = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(named) == "hdfs:///shared/ckpt"
    assert named.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt/"


def test_combined_csv_parts_keep_order_under_one_header(spark, root):
    import glob
    import os
    import tempfile
    from adloom.operators import report_files as rf
    from adloom.sources.tables import table_scan
    lines = table_scan(spark, root, "report_lines")
    out = os.path.join(tempfile.mkdtemp(prefix="combined-"), "out")
    rf.write_combined_csv(lines, out, lines_per_part=40)
    combined = rf.combine_report_files(lines).select("report_type", "file_name", "line_no", "line", "header") \
        .orderBy("report_type", "file_name", "line_no").collect()
    expected = {}
    for r in combined:
        expected.setdefault(r.report_type, (r.header, []))[1].append(r.line)
    assert expected
    for report_type, (header, body) in expected.items():
        parts = sorted(glob.glob(os.path.join(out, f"report_type={report_type}", "part=*")),
                       key=lambda d: int(d.rsplit("=", 1)[1]))
        assert len(parts) == -(-len(body) // 40)
        written = []
        for d in parts:
            files = [f for f in glob.glob(os.path.join(d, "part-*")) if not f.endswith(".crc")]
            assert len(files) == 1
            with open(files[0], newline="") as fh:
                text = fh.read().split("\n")[:-1]
            assert len(text) <= 40 + (d == parts[0])
            written += text
        assert written == [header, *body]
