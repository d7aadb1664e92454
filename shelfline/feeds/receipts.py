"""Ingestion metadata columns for rows decoded from a response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_ID_OFFSET = 2**62
_FETCH_BITS, _POSITION_BITS = 41, 20


def ingestion_metadata_columns(position: Column) -> dict[str, Column]:
    """Return ``record_id`` and ``written_at`` for the row at ``position`` within a decoded response.

    Both depend only on the response, so they are deterministic across reruns. The ids are greater than
    collector-assigned ids and increase with ``fetch_id``, so deduplicating by highest id prefers decoded rows
    over landed rows and later responses over earlier ones. Values too large for their bit fields are hashed
    into a range above all other ids.
    """
    fetch_id = F.col("fetch_id")
    id_range_size = 2 ** (_FETCH_BITS + _POSITION_BITS)
    is_in_range = fetch_id.between(-(2**_FETCH_BITS), 2**_FETCH_BITS - 1) & (
        position < 2**_POSITION_BITS
    )
    hashed_id = id_range_size + F.pmod(
        F.xxhash64(fetch_id, position), F.lit(id_range_size)
    )
    relative_id = F.when(
        is_in_range, fetch_id * 2**_POSITION_BITS + position
    ).otherwise(hashed_id)
    return {
        "record_id": _RECORD_ID_OFFSET + relative_id,
        "written_at": F.col("fetched_at"),
    }
