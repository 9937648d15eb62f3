"""Message routing between blocks and buckets, with two-stage aggregation for skewed buckets.

A message has a `block`, a `bucket`, and `keys` with their `counts`. A hot key produces a message
from every block that contains it, so the blocks of a skewed bucket are hash-partitioned across
relays. Each relay pre-aggregates its blocks' counts, sends them to the bucket as a single block,
and forwards the response. Messages for all other buckets are routed directly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from studylake.llm.arrays import Ragged
from studylake.llm.tasks import Columns, map_cogroups, map_groups
from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize

# Target number of messages that one bucket or relay processes in a single task.
MESSAGES_PER_TASK = 2**21

_ROUTING_KEY = ["bucket", "relay"]


class Post:
    """Routes `messages` from `n_blocks` blocks to buckets. Relays use negative block IDs."""

    def __init__(self, requests: DataFrame, n_blocks: int):
        self.messages, self._relayed = requests, None
        if n_blocks > MESSAGES_PER_TASK:
            routed = _with_relays(materialize(requests, "reports"))
            self._relayed = routed.filter(col("relay").isNotNull())
            merged = map_groups(
                self._relayed, _ROUTING_KEY, _merge_counts, requests.schema.toDDL()
            )
            self.messages = (
                routed.filter(col("relay").isNull()).drop("relay").unionByName(merged)
            )

    def hand_back(self, responses: DataFrame) -> DataFrame:
        """Fan out each relay's response to its blocks, filtered to the keys each block requested.

        Any extra response columns must be additive. Their totals are preserved.
        """
        if self._relayed is None:
            return responses
        responses = materialize(responses, "answers")
        relay_responses = responses.filter(col("block") < 0).withColumnRenamed(
            "block", "relay"
        )
        schema = responses.schema.toDDL()
        forwarded = map_cogroups(
            self._relayed, relay_responses, _ROUTING_KEY, _forward_responses, schema
        )
        return responses.filter(col("block") >= 0).unionByName(forwarded)


def sum_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one bucket's distinct keys, their total counts, and each entry's inverse index."""
    keys, inverse = np.unique(
        Ragged.from_arrow(messages["keys"]).values, return_inverse=True
    )
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, Ragged.from_arrow(messages["counts"]).values)
    return keys, totals, inverse


def _with_relays(requests: DataFrame) -> DataFrame:
    """Add a `relay` column, which is null unless the message's bucket is skewed."""
    n_relays = ceil(count("*") / MESSAGES_PER_TASK).alias("n_relays")
    skewed_buckets = (
        requests.groupBy("bucket").agg(n_relays).filter(col("n_relays") > 1)
    )
    skewed_buckets = materialize(skewed_buckets, "crowded")
    routed = look_up(
        requests, skewed_buckets, skewed_buckets.count(), ["bucket"], ["block"]
    )
    relay_id = -1 - pmod(xxhash64("block"), col("n_relays"))
    return routed.select(*requests.columns, relay_id.alias("relay"))


def _merge_counts(messages: pa.Table) -> Columns:
    keys, totals, _ = sum_by_key(messages)
    offsets = np.array([0, len(keys)])
    return {
        "block": messages["relay"][:1],
        "bucket": messages["bucket"][:1],
        "keys": Ragged(keys, offsets).to_arrow(),
        "counts": Ragged(totals, offsets).to_arrow(),
    }


def _forward_responses(messages: pa.Table, answer: pa.Table) -> Iterator[Columns]:
    if not len(answer):
        return
    requested = Ragged.from_arrow(messages["keys"])
    found = Ragged.from_arrow(answer["keys"]).values
    keys = requested.keep(np.isin(requested.values, found))
    counts = Ragged.from_arrow(answer["counts"]).values[
        np.searchsorted(found, keys.values)
    ]
    forwarded = {
        "block": messages["block"],
        "bucket": messages["bucket"],
        "keys": keys.to_arrow(),
        "counts": Ragged(counts, keys.offsets).to_arrow(),
    }
    additive_cols = set(answer.column_names) - {*forwarded, "relay"}
    is_first_row = np.arange(len(messages)) == 0
    yield forwarded | {
        name: is_first_row * answer[name][0].as_py() for name in additive_cols
    }
