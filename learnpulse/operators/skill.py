"""How able accounts are and how easy topics are, told apart.

A correct answer has the chance s(a + e), with a number ``a`` for the account, a
number ``e`` for the topic and s(x) = 1 / (1 + exp(-x)).  The fitted numbers make the
answers most likely, less half the sum of their squares, which holds back numbers
that rest on few quizzes.  Accounts and topics are improved in turn, each side by one
join and one aggregate over the quizzes counted per account and topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions import scoring as S

#: The sum to minimise bends by at least 1 in every direction, so no number is further off than this slope's length.
SLOPE_LEFT = 0.004


def quiz_counts(events: DataFrame) -> DataFrame:
    """(account, topic, quizzes, correct) of all quiz events that name a topic."""
    quizzes = events.where((F.col("event_type") == S.QUIZ_EVENT) & F.col("topic").isNotNull())
    return quizzes.groupBy(F.col("user_id").alias("account"), "topic").agg(
        F.count("*").alias("quizzes"), F.count_if("is_correct").alias("correct")
    )


def start(counts: DataFrame, side: str) -> DataFrame:
    """(side, number, quizzes, correct, slope) before the first step; ``side`` is account or topic."""
    totals = counts.groupBy(side).agg(F.sum("quizzes").alias("quizzes"), F.sum("correct").alias("correct"))
    return totals.select(side, F.lit(0.0).alias("number"), "quizzes", "correct", F.lit(0.0).alias("slope"))


def improve(counts: DataFrame, side: str, numbers: DataFrame, other: str, others: DataFrame, shift: float) -> DataFrame:
    """One step of all numbers of a side while the other side stands still.

    ``shift`` is first added to this side and taken from the other, which leaves
    every chance as it is.  Steps are Newton's, shortened so that none goes too far.
    """
    theirs = others.select(other, (F.col("number") - shift).alias("theirs"))
    mine = numbers.select(side, (F.col("number") + shift).alias("number"), F.col("quizzes").alias("all"), F.col("correct").alias("all_correct"))
    chance = 1 / (1 + F.exp(-(F.col("number") + F.col("theirs"))))
    rows = counts.join(theirs, other).join(mine, side).withColumn("chance", chance)
    sums = rows.groupBy(side, "number", "all", "all_correct").agg(
        (F.sum(F.col("quizzes") * F.col("chance") - F.col("correct")) + F.col("number")).alias("slope"),
        (F.sum(F.col("quizzes") * F.col("chance") * (1 - F.col("chance"))) + 1).alias("bend"),
    )
    step = F.signum("slope") * F.log1p(F.abs("slope") / F.col("bend"))
    return sums.select(side, (F.col("number") - step).alias("number"), F.col("all").alias("quizzes"), F.col("all_correct").alias("correct"), "slope")


def state(numbers: DataFrame) -> tuple[int, float, float]:
    """How many numbers a side has, their sum, and the sum of their squared slopes."""
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    return tuple(numbers.agg(F.count("*"), total(F.col("number")), total(F.col("slope") * F.col("slope"))).first())


def model_rows(accounts: DataFrame, topics: DataFrame) -> DataFrame:
    """(kind, id, quizzes, correct, number, chance); the chance is that of an average opposite."""
    side = lambda rows, kind, name: rows.select(
        F.lit(kind).alias("kind"), F.col(name).alias("id"), "quizzes", "correct", "number", (1 / (1 + F.exp(-F.col("number")))).alias("chance")
    )
    return side(accounts, "ACCOUNT", "account").union(side(topics, "TOPIC", "topic"))
