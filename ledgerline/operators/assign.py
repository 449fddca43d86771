"""Round-robin assignment of items to owners (customers to reps, products to categories).

Owners are numbered 0..n-1 in ascending key order and only the first
``n_owners`` take part; an item goes to the owner whose number equals its key
modulo n (``pmod``, so negative keys wrap too). The owner side has at most
``n_owners`` rows and is broadcast; items are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.dense_keys import dense_number


def round_robin_assign(
    items: DataFrame, item_key: str, owners: DataFrame, owner_key: str, n_owners: int | None = None
) -> DataFrame:
    """Pairs (item_key, owner_key): each item with the owner in slot ``pmod(item_key, n)``.

    ``n`` is ``n_owners`` when given (owners beyond it get no items), else the
    number of owners; it must not exceed the number of owners.
    """
    numbered = dense_number(owners.select(owner_key).distinct(), owner_key, "_slot")
    if n_owners is None:
        n_owners = numbered.count()
    slots = F.broadcast(
        numbered.filter(F.col("_slot") <= n_owners).select(owner_key, (F.col("_slot") - 1).alias("_slot"))
    )
    return (
        items.select(item_key)
        .withColumn("_slot", F.pmod(F.col(item_key), F.lit(n_owners)))
        .join(slots, "_slot")
        .select(item_key, owner_key)
    )
