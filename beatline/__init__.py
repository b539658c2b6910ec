"""Spark-native pipeline for annotated Holter ECG recordings.

The package reads raw signal and annotation lines, validates and stages them,
denoises and normalises every recording, cuts labelled heartbeat windows,
rebalances rare classes, and trains, scores and compares MLlib classifiers.
Every step is a DataFrame transformation that Spark plans, partitions and
shuffles; nothing passes a whole table through the driver.

Layout:

- ``sources``: readers for the landing tables and the wide beat export.
- ``functions``: column expressions shared by all steps (parsing, classes).
- ``operators``: reusable transformations (series, wavelets, beats,
  neighbours, sampling, oversampling, models).
- ``evaluation``: confusion counts and the metrics derived from them.
- ``plans``: the jobs a data team runs, each taking a table folder.
- ``streaming``: incremental and streaming ingestion jobs.
"""

__all__ = ["session"]
