"""parcelmart: a Spark warehouse for a grocery delivery service.

It loads the wide delivery extract, normalizes it into keyed tables with
repeatable merges, checks integrity, and builds daily and monthly marts of
orders, revenue, profit, cancellations, customers, couriers and products.
"""

__version__ = "0.1.0"
