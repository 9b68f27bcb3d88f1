"""Preparing text corpora for training language models: deduplication, filtering, scans, formatting and packing.

Documents are rows with a `text` and a `doc_id`, which is unique and never null. Jobs read these two columns
and pass others through where they return documents, whatever their names. An empty table gives an empty result.
"""
