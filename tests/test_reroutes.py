"""Compare shipment reroute chains with a reference traversal of the parent links."""

import random

from orderlapse.operators.reroutes import (
    compute_rejections_by_hops,
    trace_reroute_chains,
)
from tests.compare import assert_same_rows, values
from tests.rows import header, item


def walk(shipment, parents):
    visited = [shipment]
    while parents[visited[-1]] in parents:
        if parents[visited[-1]] in visited:
            return shipment, "loop", None, None, None
        visited.append(parents[visited[-1]])
    root = visited[-1]
    status = "rooted" if parents[root] is None else "broken"
    return shipment, status, root, f"store of {root}", len(visited) - 1


def test_traces_deep_broken_and_cyclic_chains(make_sources):
    rng = random.Random(3)
    parents = {
        "deep0": None,
        "orphan0": "gone",
        "blank": "",
        "self": "self",
        "tail0": "ring5",
    }
    for prefix, length in (("deep", 300), ("orphan", 17), ("tail", 40)):
        parents |= {f"{prefix}{n}": f"{prefix}{n - 1}" for n in range(1, length)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 32}" for n in range(32)}
    parents |= {f"twig{n}": rng.choice(list(parents)) for n in range(200)}
    parents |= {f"any{n}": f"any{rng.randrange(205)}" for n in range(200)}
    headers = [
        header(
            shipment_id=shipment,
            parent_shipment_id=parent,
            str_id=f"store of {shipment}",
        )
        for shipment, parent in parents.items()
    ]
    chains_df = trace_reroute_chains(make_sources(store_orders=headers).headers)
    assert_same_rows(
        chains_df.collect(), [walk(shipment, parents) for shipment in parents]
    )


def test_hop_count_excludes_reroute_to_rejection_store(make_sources):
    shipments = [
        ("a", "1001", None),
        ("b", "1002", "a"),
        ("x", "9999", "a"),
        ("y", "9996", "b"),
    ]
    line_assignments = [("a", "1001")] * 3 + [
        ("x", "9999"),
        ("b", "1002"),
        ("y", "9996"),
    ]
    sources = make_sources(
        store_orders=[
            header(shipment_id=s, str_id=store, parent_shipment_id=p)
            for s, store, p in shipments
        ],
        store_order_items=[
            item(),
            *(item(shipment_id=s, str_id=store) for s, store in line_assignments),
        ],
    )
    rates_df = compute_rejections_by_hops(
        sources.items, trace_reroute_chains(sources.headers)
    )
    assert values(
        rates_df, "hops", "line_count", "rejected_cost", "rejection_rate"
    ) == [
        (None, 1, 10, 1.0),
        (0, 4, 10, 0.25),
        (1, 2, 10, 0.5),
    ]
