"""starmart: a Spark-native procurement and order warehouse.

It turns raw order-processing extracts (suppliers, products, customers,
employees, shippers, order headers and order lines) into a star schema with
stable surrogate keys, exact decimal amounts and a generated calendar, checks
the star before publishing it, and answers the procurement and sales reports
on top of it. Everything is expressed with DataFrames so Catalyst plans the
work and it scales with the cluster.
"""

__all__ = ["schema"]
