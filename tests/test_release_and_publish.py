"""Published JSON records read back as they were, and a released data set without real keywords or ids."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from adloom.functions.labels import result_to_json
from adloom.operators.release import FACT_TABLES, IDENTIFYING
from adloom.plans.dashboard_jobs import publish_results
from adloom.plans.release_jobs import write_release
from adloom.sources.tables import table_scan

SCHEMA = "slot string, clicks long, ratio double, day date"
# Made-up rows: an undefined ratio, missing values, quotes and a dash that is text.
ROWS = [("a \"b\"\n,é", 2**60, -1.0, None), (None, None, None, None), ("-", -1, 0.1, None), ("-1", 3, 2.5, None)]


def test_json_keeps_nulls_numbers_and_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plain = [r.json for r in result_to_json(df).collect()]
    assert [list(json.loads(x).values()) for x in plain] == [list(r) for r in ROWS]
    again = spark.createDataFrame([(x,) for x in plain], "j string").select(F.from_json("j", SCHEMA).alias("r")).select("r.*")
    assert again.collect() == df.collect()
    dashed = [json.loads(r.json) for r in result_to_json(df, dash_for=-1).collect()]
    assert list(dashed[0]) == ["slot", "clicks", "ratio", "day"]
    assert [r["ratio"] for r in dashed] == ["-", None, 0.1, 2.5] and [r["clicks"] for r in dashed] == [2**60, None, "-", 3]


def test_publishing_again_replaces_the_records(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    results = {"slot_device_performance": df.where("clicks > 0 or slot is null"), "campaign_roas": df, "network_performance": df.limit(0)}
    for _ in range(2):
        got = {r.result: tuple(r)[1:] for r in publish_results(results, str(tmp_path)).collect()}
        assert got == {"slot_device_performance": (3, 6, 1), "campaign_roas": (4, 7, 0), "network_performance": (0, 0, 0)}
    assert publish_results({"campaign_roas": df.limit(1)}, str(tmp_path)).first().records == 1


def test_released_tables_hold_no_real_keyword_or_id(spark, root, tmp_path):
    facts = {name: table_scan(spark, root, name) for name in FACT_TABLES}
    mapping, answers = table_scan(spark, root, "campaign_map"), table_scan(spark, root, "keyword_map")
    counts = write_release(facts, mapping, answers, f"{tmp_path}/one")
    full_map = spark.read.parquet(f"{tmp_path}/one/campaign_map")
    totals = counts.agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).first().asDict()
    for name, kind in FACT_TABLES.items():
        assert totals[kind] + (totals["keyword_rows_withheld"] if name == "keyword_stats" else 0) == facts[name].count()
        released = spark.read.parquet(f"{tmp_path}/one/{name}")
        assert not set(released.columns) & set(IDENTIFYING)
        assert released.join(full_map, released.campaign_id == full_map.new_campaign_id, "left_anti").count() == 0
    words = spark.read.parquet(f"{tmp_path}/one/keyword_stats")
    assert words.where("KeywordText is null").count() == 0
    real_names = facts["keyword_stats"].select("Campaign_name").distinct()
    assert words.join(real_names, "Campaign_name", "left_semi").count() == 0
    # With the extended map a second release gives the same surrogates.
    again = write_release(facts, full_map, answers, f"{tmp_path}/two")
    assert sorted(again.collect()) == sorted(counts.collect())
    assert spark.read.parquet(f"{tmp_path}/two/campaign_map").count() == full_map.count()
