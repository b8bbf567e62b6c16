"""Text preprocessing for language model training: filtering, deduplication, redaction, formatting and packing.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Operators that add columns overwrite
existing columns of the same name and preserve all others. Null text is always treated as empty. Spans are
``(start, end)`` with an exclusive end. ``queries`` applies each operator to a directory of tables.

Spark handles partitioning, shuffles and joins; NumPy processes bounded-size batches within each task. Intermediate
tables are written under ``spark.checkpoint.dir``, so losing an executor only requires recomputing the current step.
"""
