"""Name matching rules used when resolving target feeds to members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target labels that name a store by its number, as the target feed writes
# them: store numbers 5, 8, 10, 21, 34 and 39. Any other label is compared
# with the store number as it stands.
DEFAULT_STORE_LABELS: dict[str, str] = {
    "Store Number 5": "5",
    "Store Number 8": "8",
    "Store Number 10": "10",
    "Store Number 21": "21",
    "Store Number 34": "34",
    "Store Number 39": "39",
}


def normalize_channel_name(name: Column) -> Column:
    """Lower-case and drop every hyphen; spaces and other characters stay.

    'In-Store', 'IN-STORE' and 'instore' agree; 'In Store' does not.
    """
    return F.lower(F.replace(name, F.lit("-"), F.lit("")))


def store_label(target_name: Column, labels: Mapping[str, str] | None = None,
                corrected: bool = False) -> Column:
    """The store number text a target name stands for.

    By default only the labels in ``labels`` map to a number and any other
    name passes through unchanged, so a bare '12' matches store 12 while
    'Store Number 12' matches nothing. ``corrected`` reads the number of any
    'Store Number N' label.
    """
    if corrected:
        number = F.regexp_extract(target_name, r"^Store Number ([0-9]+)$", 1)
        return F.when(number != "", number).otherwise(target_name)
    labels = DEFAULT_STORE_LABELS if labels is None else labels
    expr = None
    for label, number in labels.items():
        expr = F.when(target_name == label, F.lit(number)) if expr is None else expr.when(
            target_name == label, F.lit(number))
    return target_name if expr is None else expr.otherwise(target_name)
