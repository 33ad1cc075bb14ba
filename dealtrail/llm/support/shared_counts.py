"""Corpus-wide counts of hashed keys, for tables far too large to broadcast.

Each block of documents sends the local counts of its distinct keys to the shards that own them.
Each shard sums the counts and responds to every sender with totals for only the keys it requested.
Responses are in key order, so they omit the keys.

With many shards, counts are aggregated over multiple hops, each of which resolves some bits of the
owning shard's id. This bounds each shard's fan-in, even for a hot key that occurs in every
document, and keeps messages from fragmenting as the corpus grows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealtrail.llm.support import ragged
from dealtrail.llm.support.batches import map_cogroups, map_groups

REQUEST_SCHEMA = "sender long, shard long, keys binary, counts binary"
RESPONSE_SCHEMA = "sender long, answerer long, counts binary"
BLOCKS_PER_SHARD = 4
# Hash bits that identify a key within a shard. Shards grow in number rather than size, so the
# collision rate stays at about one key in 200,000 at any scale. Colliding keys share a count.
KEY_BITS = 38
# One hop supports up to 16,384 blocks; two support 67 million.
HOP_BITS = 12


@dataclass(frozen=True)
class Route:
    """Routing for one ``hop`` from a given number of ``blocks`` to the shards owning their keys."""

    blocks: int
    hop_bits: int = HOP_BITS
    hop: int = 1

    @property
    def shard_bits(self) -> int:
        """Number of bits in a shard id."""
        return min(64 - KEY_BITS, ((self.blocks - 1) // BLOCKS_PER_SHARD).bit_length())

    @property
    def open_bits(self) -> int:
        """Number of low bits of the owning shard's id left for later hops to resolve."""
        return max(0, self.shard_bits - self.hop * self.hop_bits)

    def stops(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return each key's next shard id: high bits from its owner, low bits from the sender."""
        source_shard = sender // BLOCKS_PER_SHARD if self.hop == 1 else sender
        owner_prefix = keys >> (KEY_BITS + self.open_bits) << self.open_bits
        return owner_prefix + source_shard % (1 << self.open_bits)


@dataclass(frozen=True)
class KeyCounter:
    """A sender's sorted distinct ``keys``, with each occurrence's index into them in ``slots``."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, route: Route) -> KeyCounter:
        """Truncate hashes to keys whose leading bits are the owning shard's id."""
        return cls(
            *np.unique(
                hashes >> (64 - KEY_BITS - route.shard_bits), return_inverse=True
            )
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by key, returning one row per key and one column per input row."""
        return np.column_stack(
            [np.bincount(self.slots, row, len(self.keys)) for row in weights]
        )

    def request(self, route: Route, sender: int, weights: np.ndarray) -> list:
        """Build ``REQUEST_SCHEMA`` rows with a separate count for each row of ``weights``."""
        shards = route.stops(sender, self.keys)
        bounds = ragged.run_bounds(shards)
        return [
            np.full(len(bounds) - 1, sender),
            shards[bounds[:-1]],
            ragged.pack_sorted(self.keys, bounds),
            ragged.pack(self.sums(weights).ravel(), bounds * len(weights)),
        ]

    def totals(self, answers: pa.Table, kinds: int) -> np.ndarray:
        """Decode a sender's responses into ``kinds`` rows of corpus-wide counts per occurrence."""
        counts, _ = ragged.unpack(answers.sort_by("answerer")["counts"])
        return (
            counts.reshape(len(self.keys), kinds)
            .T.astype(float)
            .take(self.slots, axis=1)
        )


def build_responses(requests: DataFrame, route: Route) -> DataFrame:
    """Aggregate the counts and return one ``RESPONSE_SCHEMA`` row per ``REQUEST_SCHEMA`` row."""
    if not route.open_bits:
        return map_groups(requests, ["shard"], _aggregate_requests, RESPONSE_SCHEMA)
    partitioned = requests.repartition("shard")
    next_route = replace(route, hop=route.hop + 1)
    forwarded = map_groups(
        partitioned, ["shard"], partial(_forward_requests, next_route), REQUEST_SCHEMA
    )
    responses = build_responses(forwarded, next_route).withColumnRenamed(
        "sender", "shard"
    )
    return map_cogroups(
        partitioned, responses, "shard", _relay_responses, RESPONSE_SCHEMA
    )


class _ShardRequests:
    """The decoded requests received by one shard."""

    def __init__(self, requests: pa.Table):
        keys, self._bounds = ragged.unpack_sorted(requests["keys"])
        self._senders = requests["sender"].to_numpy()
        self.shard = requests["shard"][0].as_py()
        self.tally = KeyCounter(*np.unique(keys, return_inverse=True))
        self.counts = ragged.unpack(requests["counts"])[0].reshape(len(keys), -1).T

    def reply(self, totals: np.ndarray) -> list:
        """Build ``RESPONSE_SCHEMA`` rows from one row of ``totals`` per requested key."""
        packed = ragged.pack(totals.ravel(), self._bounds * len(self.counts))
        return [self._senders, np.full(len(self._senders), self.shard), packed]


def _aggregate_requests(requests: pa.Table) -> list:
    decoded = _ShardRequests(requests)
    return decoded.reply(
        decoded.tally.sums(decoded.counts).take(decoded.tally.slots, axis=0)
    )


def _forward_requests(route: Route, requests: pa.Table) -> list:
    decoded = _ShardRequests(requests)
    return decoded.tally.request(route, decoded.shard, decoded.counts)


def _relay_responses(requests: pa.Table, answers: pa.Table) -> list:
    decoded = _ShardRequests(requests)
    return decoded.reply(decoded.tally.totals(answers, len(decoded.counts)).T)
