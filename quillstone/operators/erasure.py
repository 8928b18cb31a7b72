"""Removal of named customers from ids and from free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ERASED = "ERASED"
_RUNS = "([A-Za-z0-9]+|[^A-Za-z0-9]+)"


def is_listed(customer_id: Column, ids: list[str]) -> Column:
    """Whether an id, upper-cased and without spaces around it, is in ``ids``; never NULL."""
    return F.coalesce(F.trim(F.upper(customer_id)).isin(list(ids)), F.lit(False))


def without_listed(customer_id: Column, ids: list[str]) -> Column:
    return F.when(~is_listed(customer_id, ids), customer_id)


def text_without(text: Column, ids: list[str]) -> Column:
    """``text`` with every listed id replaced by ``ERASED``, in any case of A-Z, unless an ASCII
    letter or digit stands next to it.

    Ids of letters and digits are looked up run by run in one set, so the cost per text does not
    grow with the list. Only ids with other characters need a pattern of their own."""
    plain = {i.upper() for i in ids if re.fullmatch("[A-Za-z0-9]+", i)}
    other = sorted({i for i in ids if i and i.upper() not in plain}, key=len, reverse=True)
    if other:
        pattern = "|".join(map(re.escape, other))
        text = F.regexp_replace(text, f"(?i)(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])", ERASED)
    if plain:
        listed = lambda run: F.upper(run).isin(sorted(plain))
        runs = F.regexp_extract_all(text, F.lit(_RUNS), F.lit(1))
        text = F.when(F.exists(runs, listed), F.array_join(
            F.transform(runs, lambda run: F.when(listed(run), ERASED).otherwise(run)), "")).otherwise(text)
    return text
