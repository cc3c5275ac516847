"""Connected components, and the customer clusters built on them."""

from orderwright.operators import analytics
from orderwright.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    """The order of ids that slows label spreading most: the two smallest at opposite ends."""
    chain = [0, *range(2, 300), 1]
    edges = list(zip(chain, chain[1:])) + [(400, 401), (401, 401), (None, 5), (402, 402)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(300)} | {400: 400, 401: 400}


def test_orders_linked_in_a_chain(spark):
    """Each made-up order shares a phone with the order before and an e-mail with the next."""
    chain = [1, *range(3, 60), 2]
    rows = [(order, 1000 + i // 2, f"m{(i + 1) // 2}@example.com") for i, order in enumerate(chain)]
    rows += [(90, None, None)]
    orders = spark.createDataFrame(rows, "source_order_id long, customer_unified_key long, email string")
    found = {r.source_order_id: (r.cluster_id, r.cluster_size) for r in analytics.identity_clusters(orders).collect()}
    assert found == {order: (1, 59) for order in chain} | {90: (90, 1)}
