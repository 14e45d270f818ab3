"""Judges decide whether a response agrees with the expected response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragweave.functions.text import token_list
from ragweave.models.generators import Generator


def token_f1(response: Column, expected: Column) -> Column:
    """Multiset token F1 of two texts as a column expression."""
    a, b = token_list(response), token_list(expected)
    common = F.aggregate(
        F.array_distinct(F.array_intersect(a, b)), F.lit(0),
        lambda acc, t: acc + F.least(F.size(F.filter(a, lambda x: x == t)),
                                     F.size(F.filter(b, lambda x: x == t))))
    return F.when(common > 0, 2.0 * common / (F.size(a) + F.size(b))).otherwise(F.lit(0.0))


class Judge:
    """Interface: ``judge(df, request, response, expected)`` returns ``df``
    with a ``verdict`` column holding 'YES' or 'NO', or null where the judge
    failed; ``error`` then says why."""

    judge_id = "judge"

    def judge(self, df: DataFrame, request: str, response: str, expected: str) -> DataFrame:
        raise NotImplementedError


class TokenF1Judge(Judge):
    """'YES' when the token F1 against the expected response reaches the
    threshold (after the SQuAD answer metric)."""

    def __init__(self, threshold: float = 0.5):
        self.threshold = threshold
        self.judge_id = f"token-f1-{threshold}"

    def judge(self, df, request, response, expected):
        f1 = token_f1(F.col(response), F.col(expected))
        return df.withColumn("verdict", F.when(f1 >= self.threshold, "YES").otherwise("NO"))


class LMJudge(Judge):
    """A language model asked whether the response is correct; the first
    YES or NO in its completion is the verdict, anything else is 'NO'. A failed
    call gives no verdict and leaves its error on the row, behind an earlier one."""

    TEMPLATE = ("Question: %s\nExpected answer: %s\nGiven answer: %s\n"
                "Does the given answer agree with the expected answer? Reply YES or NO.")

    def __init__(self, generator: Generator):
        self.generator = generator
        self.judge_id = f"lm-{generator.generator_id}"

    def judge(self, df, request, response, expected):
        texts = [F.coalesce(F.col(c), F.lit("")) for c in (request, expected, response)]
        before = F.col("error") if "error" in df.columns else F.lit(None).cast("string")
        asked = (df.withColumn("prompt", F.format_string(self.TEMPLATE, *texts))
                 .withColumn("_error", before).drop("completion", "error"))
        out = self.generator.generate(asked)
        word = F.upper(F.regexp_extract(F.coalesce("completion", F.lit("")), r"(?i)\b(YES|NO)\b", 1))
        return (out.withColumn("verdict", F.when(F.col("error").isNull(), F.when(word == "YES", "YES").otherwise("NO")))
                .withColumn("error", F.coalesce("_error", "error")).drop("prompt", "completion", "_error"))
