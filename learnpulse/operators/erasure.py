"""Find and remove every row that mentions a deleted account.

An account id is 24 hexadecimal digits, so all ids that a row could mention are read
from its texts by one pattern.  Rows are then grouped by what they mention.  These
groups, not the rows, are compared with the deleted accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_ID = r"\A[0-9a-fA-F]{24}\z"
#: Looks ahead, so that ids inside a longer run of digits are found at every place.
ID_ANYWHERE = r"(?=([0-9a-fA-F]{24}))"
OWNER, MENTIONS = "_owner", "_mentions"


def mark(rows: DataFrame, owner: str, texts: list[str | Column]) -> DataFrame:
    """The rows with the account each belongs to (null if that is no account id) and all ids in its texts."""
    found = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(ID_ANYWHERE), F.lit(1))
    return rows.withColumns({
        OWNER: F.when(F.rlike(owner, F.lit(WHOLE_ID)), F.lower(owner)),
        MENTIONS: F.array_sort(F.array_distinct(F.transform(found, F.lower))),
    })


def mention_groups(marked: DataFrame) -> DataFrame:
    """(_owner, _mentions, rows): how many rows mention the same ids."""
    return marked.where(F.size(MENTIONS) > 0).groupBy(OWNER, MENTIONS).agg(F.count("*").alias("rows"))


def deleted_accounts(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """(account_id) of every owner that is no longer an account, in lower case."""
    owners = groups.where(F.col(OWNER).isNotNull()).select(F.col(OWNER).alias("account_id")).distinct()
    return owners.join(accounts.select(F.lower("account_id").alias("account_id")), "account_id", "left_anti")


def affected_groups(groups: DataFrame, deleted: DataFrame) -> DataFrame:
    """The groups once for each deleted account they mention, named by ``account_id``."""
    return groups.withColumn("account_id", F.explode(MENTIONS)).join(deleted, "account_id", "left_semi")


def without_affected(marked: DataFrame, affected: DataFrame) -> DataFrame:
    """The rows that mention no deleted account, as they were before they were marked."""
    return marked.join(affected.select(MENTIONS).distinct(), MENTIONS, "left_anti").drop(OWNER, MENTIONS)
