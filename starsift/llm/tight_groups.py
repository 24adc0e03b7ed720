"""Group similar sets so that candidates can be pruned using a group's token union, or just a bitmap sketch of it.

A sketch is a bitmap of power-of-two length, indexed by token hash modulo that length. Each bit that is set in a query's
sketch but not in a union's implies a query token that no group member contains. Sketches therefore give an upper bound
on the true overlap, without shuffling the full sets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    to_bytes_array,
    counts_to_offsets,
    run_start_mask,
    unpack_arrays,
)

# Maximum ratio of a group's union size to the size of its smallest member.
MAX_UNION_GROWTH = 1.25

SKETCH_BITS_PER_TOKEN = 4
SKETCH_COMPRESSION_RATIO = 64 // SKETCH_BITS_PER_TOKEN

_TOKENS, _LONG = pa.list_(pa.int64()), pa.int64()
_MEMBERS_TYPE = pa.list_(
    pa.struct(
        dict(node=_LONG, label=_LONG, size=_LONG, shingles=_TOKENS, sketch=pa.binary())
    )
)
_GROUP_SUMMARY_FIELDS = dict(
    group=_LONG, n_members=_LONG, smallest=_LONG, sketch=pa.binary()
)
GROUPS_TYPE = pa.list_(
    pa.struct(dict(_GROUP_SUMMARY_FIELDS, token_union=_TOKENS, members=_MEMBERS_TYPE))
)


def build_tight_groups(sets: pa.StructArray) -> list[dict]:
    """Greedily partition ``sets`` into groups whose token union stays within ``MAX_UNION_GROWTH``.

    Similar sets tend to share their smallest hashes, so sets are sorted by those and each is tested only against the
    most recent group.
    """
    members = pa.table(
        {name: sets.field(name) for name in ("node", "label", "size")}
    ).to_pylist()
    for member, shingles in zip(members, sets.field("shingles")):
        member["shingles"] = shingles.values.to_numpy()
        member["sketch"] = _build_sketch(member["shingles"])

    groups = []
    for member in sorted(
        members,
        key=lambda member: (*np.sort(member["shingles"])[:16].tolist(), member["node"]),
    ):
        if groups:
            last_group = groups[-1]
            merged = np.sort(np.append(last_group["token_union"], member["shingles"]))
            union = merged[run_start_mask(merged)]
            min_size = min(last_group["smallest"], member["size"])
            if len(union) <= MAX_UNION_GROWTH * min_size:
                last_group.update(
                    token_union=union,
                    smallest=min_size,
                    members=[*last_group["members"], member],
                )
                continue
        new_group = {
            "group": member["node"],
            "smallest": member["size"],
            "token_union": member["shingles"],
        }
        groups.append({**new_group, "members": [member]})
    return [
        dict(
            group,
            n_members=len(group["members"]),
            sketch=_build_sketch(group["token_union"]),
        )
        for group in groups
    ]


def find_candidate_groups(
    queries: pa.StructArray, groups: pa.StructArray, percent: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the node ids of the queries that pass the sketch filter, and the candidate group ids for each.

    A group is a candidate if it may contain a member that is no larger than the query and ``percent`` similar to it.
    """
    nodes, sizes, n_common = (
        queries.field(name).to_numpy()[:, None] for name in ("node", "size", "n_common")
    )
    group_ids, min_sizes, n_members = (
        groups.field(name).to_numpy() for name in ("group", "smallest", "n_members")
    )
    union_sketches = [
        np.frombuffer(sketch, np.uint64)
        for sketch in to_bytes_array(groups.field("sketch"))
    ]

    widths = pc.binary_length(queries.field("sketch")).to_numpy() // 8
    n_missing = np.empty((len(nodes), len(group_ids)), int)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        query_bits = unpack_arrays(
            queries.field("sketch").take(rows), np.uint64
        ).reshape(-1, width)
        for column, union_bits in enumerate(union_sketches):
            resized_bits = np.bitwise_or.reduce(
                np.resize(union_bits, (max(len(union_bits) // width, 1), width))
            )
            n_missing[rows, column] = np.bitwise_count(query_bits & ~resized_bits).sum(
                axis=1
            )

    max_overlap = n_common - n_missing
    may_match = (100 * max_overlap >= percent * sizes) & (
        (100 + percent) * max_overlap >= percent * (sizes + min_sizes)
    )
    is_candidate = (
        may_match & (min_sizes <= sizes) & ((nodes != group_ids) | (n_members > 1))
    )
    counts = is_candidate.sum(axis=1)
    return nodes[counts > 0, 0], pa.ListArray.from_arrays(
        counts_to_offsets(counts[counts > 0]), group_ids[np.nonzero(is_candidate)[1]]
    )


def _build_sketch(tokens: np.ndarray) -> bytes:
    bits = np.zeros(
        max(2 ** (SKETCH_BITS_PER_TOKEN * len(tokens) * 2 // 3).bit_length(), 64), bool
    )
    bits[tokens & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()
