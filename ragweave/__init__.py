"""ragweave: retrieval-augmented question answering as Spark DataFrame jobs.

Chunk tables, vector indexes, batch retrieval, prompt rendering, generation,
judging, evaluation, prompt tuning, serving-log analytics and streaming jobs,
all expressed as DataFrame-to-DataFrame operators (``ragweave.operators``),
named jobs over a folder of tables (``ragweave.plans``) and Structured
Streaming jobs (``ragweave.streaming``).
"""

__version__ = "0.1.0"
