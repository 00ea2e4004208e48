"""Surrogate keys for dimension versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName, column

NO_VERSION_KEY = 0


def surrogate_key(entity_id: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """Return the surrogate key of an entity version, or ``NO_VERSION_KEY`` if ``valid_from`` is null.

    The key is a hash of both arguments, so fact tables can compute it without a dimension lookup
    and it is stable across rebuilds. A 64-bit hash can collide among billions of versions, so also
    join on the entity ID where collisions matter.
    """
    key_hash = F.xxhash64(column(entity_id).cast("bigint"), valid_from)
    return (
        F.when(F.isnull(valid_from), NO_VERSION_KEY)
        .when(key_hash == NO_VERSION_KEY, 1)
        .otherwise(key_hash)
    )
