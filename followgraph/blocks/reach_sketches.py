"""HyperLogLog sketches of each account's reachable set.

Most shuffled sketches are sparse, while most merged ones are not, so only nonzero registers are sent, at about one byte
each. Full coupons take four bytes and are sent in a second pass, only for accounts that turn out to have a low reach.

Each block stores its accounts' coupons in ``members``, with offsets in ``starts`` and addresses truncated to ``bits``
bits. A *key* is such a coupon prefixed with its account or slot index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.blocks import hyperloglog
from followgraph.blocks.graph import STEPS_PER_SAVE, Block, BlockGraph
from followgraph.blocks.hyperloglog import ADDRESS_BITS, RANK_BITS

KEYS_PER_CHUNK = 2**16
RANK_MASK = 2**RANK_BITS - 1


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    # The keys arrive in long ascending runs, so a stable sort only has to merge them.
    keys = np.sort(keys, kind="stable")
    return keys[np.diff(keys, prepend=-1) != 0]


def _extract_members(keys: np.ndarray, bits: int) -> np.ndarray:
    mask = 2 ** (bits + RANK_BITS) - 1
    return keys.astype(np.min_scalar_type(mask)) & mask


def _lists(sizes: np.ndarray, members: np.ndarray) -> Block:
    return {"starts": np.append(0, np.cumsum(sizes)), "members": members}


def _init_coupon_lists(coupons: np.ndarray, bits: int) -> Block:
    return _lists(np.ones(len(coupons), int), _extract_members(coupons, bits))


def _copy(
    members: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    owners: np.ndarray,
    bits: int,
) -> Iterator:
    """Yield bounded-size chunks of keys, built by prefixing each range of members with its owner's index."""
    starts, sizes, owners = (
        values[stops > starts] for values in (starts, stops - starts, owners)
    )
    offsets = np.append(0, np.cumsum(sizes))
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // KEYS_PER_CHUNK, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(sizes)]):
        chunk = slice(start, stop)
        indices = np.repeat(starts[chunk] - offsets[chunk], sizes[chunk]) + np.arange(
            offsets[start], offsets[stop]
        )
        yield np.repeat(owners[chunk] << bits + RANK_BITS, sizes[chunk]) | members.take(
            indices
        )


def _encode_keys(keys: np.ndarray) -> list:
    """Encode sorted keys as the first address, unary-coded ranks, and byte planes of the address deltas."""
    addresses = keys >> RANK_BITS
    rank_ends = np.cumsum(keys & RANK_MASK)
    unary = np.zeros(rank_ends[-1] + 1, bool)
    unary[rank_ends] = True
    deltas = np.diff(addresses, prepend=addresses[0])
    planes = [
        (deltas >> shift).astype(np.uint8)
        for shift in range(0, int(deltas.max()).bit_length(), 8)
    ]
    return [
        int(addresses[0]),
        *(part.tobytes() for part in (np.packbits(unary), *planes)),
    ]


def _decode_keys(first_address: int, unary: bytes, *planes: bytes) -> np.ndarray:
    ranks = np.diff(
        np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)).view(bool)),
        prepend=0,
    )
    deltas = np.zeros(len(ranks), np.int64)
    for byte_idx, plane in enumerate(planes):
        deltas |= np.frombuffer(plane, np.uint8).astype(np.int64) << 8 * byte_idx
    return (first_address + np.cumsum(deltas)) << RANK_BITS | ranks


def _build_messages(
    bits: int, block: Block, accounts: np.ndarray, slots: np.ndarray
) -> Iterator[list]:
    for keys in _copy(
        block["members"],
        block["starts"][accounts],
        block["starts"][accounts + 1],
        slots,
        bits,
    ):
        yield _encode_keys(_deduplicate_sorted(keys))


def _merge_neighbor_keys(
    bits: int, block: Block, arrivals: Iterable[tuple], mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of keys for the accounts in ``mask`` after one hop: their own keys, then their followees' keys."""
    selected = np.flatnonzero(mask)
    shift = bits + RANK_BITS
    yield from _copy(
        block["members"],
        block["starts"][selected],
        block["starts"][selected + 1],
        selected,
        bits,
    )
    for message, accounts, slots in arrivals:
        keys = _decode_keys(*message)
        entries = np.arange(
            *np.searchsorted(slots, (keys[0] >> shift, (keys[-1] >> shift) + 1))
        )
        entries = entries[mask[accounts[entries]]]
        starts, stops = (
            np.searchsorted(keys, (slots[entries] + offset) << shift)
            for offset in (0, 1)
        )
        yield from _copy(
            _extract_members(keys, bits), starts, stops, accounts[entries], bits
        )


def _build_registers(
    precision: int, block: Block, arrivals: Iterable[tuple]
) -> list[np.ndarray]:
    """Build the registers after one hop, with one row per account, split into chunks."""
    num_accounts = len(block["coupons"])
    registers = np.zeros(num_accounts << precision, np.uint8)
    for keys in _merge_neighbor_keys(
        precision, block, arrivals, np.ones(num_accounts, bool)
    ):
        np.maximum.at(registers, keys >> RANK_BITS, keys.astype(np.uint8) & RANK_MASK)
    num_chunks = min(num_accounts, len(registers) // KEYS_PER_CHUNK) + 1
    return np.array_split(registers.reshape(num_accounts, 2**precision), num_chunks)


def _merge_registers(precision: int, block: Block, arrivals: Iterable[tuple]) -> Block:
    sizes, members = [], []
    for rows in _build_registers(precision, block, arrivals):
        nonzero_indices = np.flatnonzero(rows != 0)
        sizes.append(np.bincount(nonzero_indices >> precision, minlength=len(rows)))
        members.append(
            _extract_members(
                nonzero_indices << RANK_BITS | rows.take(nonzero_indices), precision
            )
        )
    return block | _lists(np.concatenate(sizes), np.concatenate(members))


def _sum_registers(
    precision: int, hops: int, block: Block, arrivals: Iterable[tuple]
) -> Block:
    """Run the final hop, keeping only register aggregates.

    ``needed`` is the number of hops for which an account's full coupons are required.
    """
    chunks = _build_registers(precision, block, arrivals)
    harmonic = np.concatenate([hyperloglog.harmonic_sums(rows) for rows in chunks])
    filled = np.concatenate(
        [(rows != 0).sum(axis=1, dtype=np.int32) for rows in chunks]
    )
    needed = np.where(
        filled <= hyperloglog.max_sparse_coupons(precision), hops, 0
    ).astype(np.min_scalar_type(hops))
    return {
        "harmonic": harmonic,
        "filled": filled,
        "needed": needed,
        **_init_coupon_lists(block["coupons"], ADDRESS_BITS),
    }


def _needed_mask(hop: int, block: Block) -> np.ndarray:
    return block["needed"] >= hop


def _update_needed_hops(hop: int, block: Block, asked: np.ndarray | int) -> Block:
    return block | {
        "needed": np.where(asked, np.maximum(block["needed"], hop), block["needed"])
    }


def _merge_coupons(hop: int, block: Block, arrivals: Iterable[tuple]) -> Block:
    chunks, num_buffered = [np.empty(0, np.int64)], 0
    for keys in _merge_neighbor_keys(
        ADDRESS_BITS, block, arrivals, _needed_mask(hop, block)
    ):
        chunks.append(keys)
        num_buffered += len(keys)
        if num_buffered > len(chunks[0]) + KEYS_PER_CHUNK:
            chunks = [_deduplicate_sorted(np.concatenate(chunks))]
            num_buffered = 0
    keys = _deduplicate_sorted(np.concatenate(chunks))
    sizes = np.bincount(
        keys >> ADDRESS_BITS + RANK_BITS, minlength=len(block["needed"])
    )
    return block | _lists(sizes, _extract_members(keys, ADDRESS_BITS))


def _columns(precision: int, ids: np.ndarray, block: Block) -> list:
    counts = np.diff(block["starts"])
    use_registers = (counts == 0) | (counts > hyperloglog.max_sparse_coupons(precision))
    sparse_estimates = pa.array(
        hyperloglog.estimate_from_coupon_counts(counts), mask=use_registers
    )
    return [
        ids,
        sparse_estimates,
        hyperloglog.build_preambles(block["harmonic"], block["filled"], precision),
    ]


def estimate_reach(graph: BlockGraph, hops: int, precision: int) -> DataFrame:
    """Return ``(id, reach)``: the estimated number of accounts within ``hops`` hops of each one, including itself."""

    def init_block(ids: np.ndarray) -> Block:
        coupons = hyperloglog.compute_coupons(ids)
        return {"coupons": coupons, **_init_coupon_lists(coupons, precision)}

    def maybe_checkpoint(state: RDD, hop: int) -> RDD:
        if hop % STEPS_PER_SAVE == 0:
            graph.save(state, len)
        return state

    state, send_fn = graph.start(init_block), partial(_build_messages, precision)
    for hop in range(1, hops):
        state = maybe_checkpoint(
            graph.pull(state, send_fn, partial(_merge_registers, precision)), hop
        )
    state = graph.pull(state, send_fn, partial(_sum_registers, precision, hops))
    graph.save(state, len)
    for hop in range(hops, 1, -1):
        state = maybe_checkpoint(
            graph.step(
                state,
                partial(_update_needed_hops, hop - 1),
                forward=partial(_needed_mask, hop),
            ),
            hop,
        )
    send_fn = partial(_build_messages, ADDRESS_BITS)
    for hop in range(1, hops + 1):
        state = maybe_checkpoint(
            graph.pull(
                state, send_fn, partial(_merge_coupons, hop), partial(_needed_mask, hop)
            ),
            hop,
        )
    snapshot = graph.store(
        [state],
        "id bigint, counted bigint, preamble binary",
        partial(_columns, precision),
    )
    reach = F.coalesce(
        "counted", hyperloglog.estimate_from_preamble("preamble", precision)
    )
    return snapshot.frame.select("id", reach.alias("reach"))
