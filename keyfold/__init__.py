"""keyfold: batch and streaming dataflow analytics on Spark DataFrames.

The library is a set of plain functions over ``DataFrame`` and ``Column``:

* ``keyfold.functions``  Column expressions: parity, bands, list transforms, text rendering.
* ``keyfold.operators``  DataFrame operators: co-grouping, routing, combining, comparing,
  sketches, sinks and user-function adapters.
* ``keyfold.sources``    Declared table schemas and batch/stream readers.
* ``keyfold.plans``      End-to-end batch jobs over the contact, score and number tables.
* ``keyfold.streaming``  The same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
