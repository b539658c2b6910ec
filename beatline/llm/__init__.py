"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface, and a job of
``(spark, tables_dir)`` that applies it to a whole table:

- ``toxicity``: gradient-boosted toxicity scores with isotonic calibration.
- ``exact_dedup``, ``near_dedup``, ``line_dedup``, ``substring_dedup``: copies
  of whole texts, near copies, lines that spread over many sites, and long
  passages that occur twice.
- ``decontamination``: passages of a benchmark inside documents.
- ``personal_data``: e-mail addresses, IP addresses, card and phone numbers.
- ``mixing``: sources mixed to target weights.
- ``warc``: web archives rewritten with one gzip member per record.
- ``sharding``: shards under a byte limit.
- ``lexical_search``: the documents that share most with each search item.
- ``periodic_runs``: passages that repeat themselves back to back.
- ``chat_format``: chat records of many layouts in one training format.

Nothing else in the library imports this package.
"""
