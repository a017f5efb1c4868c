"""The documented links of the data model, followed by name.

| link | key | joins |
|---|---|---|
| order_item | (order_id, batch_id) | headers to the items of the same message |
| order_shipping_address | (order_id, batch_id) | headers to the address of the same message |
| inventory_item | product_id | net stock change to units ordered per product |
| bridge_order | customer_id | bridge pairs to the orders of the customer |
| bridge_user_activity | user_id | bridge pairs to the activity of the user |
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventmart.operators import bridge, inventory, orders

LINKS = ["order_item", "order_shipping_address", "inventory_item", "bridge_order", "bridge_user_activity"]


def join_related(tables: dict[str, DataFrame], link: str) -> DataFrame:
    """Follow one documented link. ``tables`` holds the record tables by kind and, for the
    bridge links, ``account_links``."""
    if link == "order_item":
        return orders.join_order_items(tables["order"], tables["item"])
    if link == "order_shipping_address":
        return orders.join_order_address(tables["order"], tables["shipping_address"])
    if link == "inventory_item":
        return inventory.join_inventory_to_products_sold(tables["inventory"], tables["item"])
    if link == "bridge_order":
        return bridge.join_bridge_orders(bridge.bridge_pairs(tables["account_links"]), tables["order"])
    if link == "bridge_user_activity":
        return bridge.join_bridge_activity(bridge.bridge_pairs(tables["account_links"]), tables["user_activity"])
    raise ValueError(f"Unknown link: {link}; known links are {', '.join(LINKS)}")
