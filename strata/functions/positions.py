"""Byte positions of pattern anchors inside a Latin-1 text column.

Spark has no function that returns the positions of all regex matches, so the
text is split on a one-character delimiter guarded by look-arounds, and the
positions are rebuilt from the piece lengths with blocked running sums (64
pieces per block), which stay near linear for dense inputs.

Higher-order function bodies are evaluated once per element, and Catalyst does
not hoist a lambda-invariant array out of them: an array expression used inside a
lambda would be recomputed for every element. Each intermediate array is
therefore materialised as a column behind a one-row ``inline`` (a ``Generate``
node, which projections are not collapsed through), and lambdas only read
columns. Everything stays in Catalyst expressions; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64
GAP = "\u0100"  # stands for an absent byte in Latin-1 text


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns computed once per row, behind a barrier to projection collapsing."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + x)


def with_prefix_sums(df: DataFrame, lens: str, out: str) -> DataFrame:
    """Add ``out``: exclusive running sums of the ``array<bigint>`` column ``lens``."""
    b = BLOCK
    tmp_sums, tmp_pre = f"_{out}_bs", f"_{out}_bp"
    n = F.size(lens)
    blocks = F.sequence(F.lit(0), F.floor((n + (b - 1)) / b).cast("int") - 1)
    df = materialize(
        df,
        **{tmp_sums: F.when(n > 0, F.transform(blocks, lambda k: _sum(F.slice(lens, k * b + 1, F.lit(b))))).otherwise(
            F.array().cast("array<bigint>")
        )},
    )
    df = materialize(
        df,
        **{tmp_pre: F.transform(tmp_sums, lambda s, k: _sum(F.slice(F.col(tmp_sums), F.lit(1), k)))},
    )
    sums = F.transform(
        F.col(lens),
        lambda x, i: F.element_at(F.col(tmp_pre), F.floor(i / b).cast("int") + 1)
        + _sum(F.slice(lens, F.floor(i / b).cast("int") * b + 1, (i % b).cast("int"))),
    )
    return materialize(df, **{out: sums}).drop(tmp_sums, tmp_pre)


def with_delimiter_positions(df: DataFrame, text: Column, delimiter_regex: str, prefix: str) -> DataFrame:
    """Split ``text`` on ``delimiter_regex`` and add the positions of the delimiters.

    ``delimiter_regex`` must consume exactly one character per match; look-arounds
    carry the rest of the pattern. Adds ``{prefix}_pieces`` and
    ``{prefix}_positions``; ``positions[k]`` is the 0-based index of the character
    consumed by match ``k``, which ends piece ``k``.
    """
    pieces, lens, starts, positions = (f"{prefix}_pieces", f"_{prefix}_lens", f"_{prefix}_starts", f"{prefix}_positions")
    df = materialize(df, **{pieces: F.coalesce(F.split(text, delimiter_regex, -1), F.array().cast("array<string>"))})
    df = materialize(df, **{lens: F.transform(pieces, lambda p: F.length(p).cast("bigint") + 1)})
    df = with_prefix_sums(df, lens, starts)
    pos = F.transform(
        F.slice(F.col(starts), F.lit(1), F.greatest(F.size(starts) - 1, F.lit(0))),
        lambda s, k: s + F.length(F.element_at(F.col(pieces), k + 1)),
    )
    return materialize(df, **{positions: pos}).drop(lens, starts)
