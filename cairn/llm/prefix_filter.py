"""Prefix filters for sets of tokens: which sets can be alike by their first tokens under a global order.

Two sets of sizes n and m with a Jaccard similarity of at least p percent lack at most
``spare(n, p)`` and ``spare(m, p)`` tokens of each other. So they share one of their first
``spare + 1`` tokens under any order of all tokens, and the place of the first common one
bounds how much they can have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage


def spare(n, percent: int):
    """How many of n tokens may be missing in a set whose similarity is ``percent`` or more; n is a number, an array or a column."""
    least = 100 - percent
    return F.floor(n * least / 100) if isinstance(n, Column) else n * least // 100


def by_rarity(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's tokens that other sets hold too, and its first tokens under three orders by rarity.

    Tokens of one set only come first under all three and match nothing, so that only their
    number ``alone`` is kept. Sets with more of them than they can spare are left out.
    """
    tokens = sets.select("set_id", F.size("shingles").cast("bigint").alias("n"), F.explode("shingles").alias("token"))
    holders = cut_lineage(tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1"))
    shared = tokens.join(holders, "token").groupBy("set_id", "n").agg(F.collect_list(F.struct("holders", "token")).alias("shared"))

    def ordered(i: int) -> Column:
        """The shared tokens by number of holders, or by its magnitude only; ties are broken in another way for every i."""
        rarity = (lambda held: F.floor(F.log2(held))) if i else (lambda held: held)
        keyed = F.transform("shared", lambda t: F.struct(rarity(t["holders"]), F.xxhash64(t["token"], F.lit(i)), t["token"].alias("token")))
        return F.sort_array(keyed)["token"]

    alone = F.col("n") - F.size("shared")
    # The optimizer may compute the first tokens of a set before it leaves the set out.
    length = F.greatest(spare(F.col("n"), percent) + 1 - alone, F.lit(0)).cast("int")
    kept = shared.where(length > 0).select("set_id", "n", alone.alias("alone"), length.alias("length"), *(ordered(i).alias(f"by{i}") for i in range(3)))
    firsts = (F.slice(f"by{i}", 1, F.col("length")).alias(f"first{i}") for i in range(3))
    return kept.select("set_id", "n", "alone", F.col("by0").alias("tokens"), *firsts)


def places(sets: DataFrame) -> DataFrame:
    """``token``, ``set_id``, ``n`` and ``place``, from 0, for each set's first tokens by rarity."""
    firsts = sets.select("set_id", "n", "alone", F.posexplode("first0").alias("at", "token"))
    return firsts.select("token", "set_id", "n", (F.col("alone") + F.col("at")).alias("place"))


def _may_be_alike(a: str, b: str, percent: int) -> Column:
    """Whether the sizes of two sets, and what follows a common token in each, leave it open that they are alike."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return (100 + percent) * rest >= percent * (n + m)


def common_firsts(some: DataFrame, others: DataFrame, which: str, percent: int) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of sets with a common first token that may be alike and meet a condition."""
    x, y = some.alias("x"), others.alias("y")
    found = x.join(y, (F.col("x.token") == F.col("y.token")) & F.expr(which) & _may_be_alike("x", "y", percent))
    return found.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
