"""Pluggable models: embedders, generators and judges.

Each model is an object the operators receive as an argument. The default
stand-ins are deterministic and run as built-in Spark expressions; real
models plug in through :class:`BatchGenerator` (an Arrow-batched Python
function run with ``mapInPandas``) or an embedder's ``embed`` column.
"""
from ragweave.models.judges import Judge, LMJudge, TokenF1Judge

__all__ = [
    "Judge",
    "LMJudge",
    "TokenF1Judge",
]
