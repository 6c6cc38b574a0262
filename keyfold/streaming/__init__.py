"""Structured Streaming versions of the batch jobs.

Every query reads its table as a file stream, keeps its progress in a checkpoint below the
output folder, and writes through an idempotent sink: the built-in file sink, or a
``foreachBatch`` that replaces exactly the partitions a batch owns.  A query stopped at any
point and started again over the same output folder therefore neither loses nor repeats
rows.  ``run`` uses the ``availableNow`` trigger: process what is there, then stop.
"""
