"""tidemark: idempotent ingestion, data-quality rules, change-data-capture and
reporting jobs for a retail landing zone, written with Spark DataFrames and
Structured Streaming.

Layers follow the usual bronze (raw, as landed), silver (typed and validated)
and gold (reporting) split. Every transformation is a DataFrame-in,
DataFrame-out function so that batch jobs and streaming micro-batches share it.
"""

__version__ = "0.1.0"
