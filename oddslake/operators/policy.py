"""One error policy for every validator.

Validators label each row with a ``reject_reason`` (null when the row is
accepted) from an ordered ``when`` chain, so the first failing check wins.
Callers choose what happens to rejected rows:

* ``"drop"``  remove them (the import default);
* ``"keep"``  keep them, with the ``reject_reason`` column;
* ``"raise"`` fail the job on the first rejected row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("drop", "keep", "raise")


def apply_policy(df: DataFrame, on_invalid: str, reason: str = "reject_reason") -> DataFrame:
    if on_invalid not in POLICIES:
        raise ValueError(f"on_invalid must be one of {POLICIES}, not {on_invalid!r}")
    if on_invalid == "keep":
        return df
    if on_invalid == "drop":
        return df.filter(F.col(reason).isNull()).drop(reason)
    # The check sits in a filter so that column pruning cannot remove it.
    failing = F.raise_error(F.concat(F.lit("rejected row: "), F.col(reason)))
    return df.filter(F.col(reason).isNull() | failing.isNull()).drop(reason)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first check whose condition is true, else null.

    A null condition counts as passing, so conditions must treat nulls
    explicitly.
    """
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
