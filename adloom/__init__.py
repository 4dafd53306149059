"""adloom: PySpark analytics for advertising exports and video-channel reports.

The package is a set of functions from DataFrame to DataFrame (usable with
``df.transform``), grouped by what they work on:

* ``adloom.functions``  – Column expressions (dates, safe ratios, text rules).
* ``adloom.sources``    – table, CSV, report-file and API-payload readers and sinks.
* ``adloom.operators``  – campaign, budget, ad, keyword, audience, masking,
  video, page and model operators.
* ``adloom.plans``      – ready-made jobs that read a folder of Parquet tables
  and run one operator chain with its default parameters.
* ``adloom.streaming``  – Structured Streaming ingestion of landed report files.
"""

__version__ = "0.1.0"
