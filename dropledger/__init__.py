"""dropledger: a Spark-native courier-delivery warehouse.

The library ingests paged JSON feeds of restaurants, couriers and deliveries,
checks them against declared data-quality rules, loads a snowflake detail
layer with stable surrogate keys and maintains a monthly courier payout ledger
with rating tiers, minimum payouts, fees and tips in exact decimal arithmetic.

Every step is a ``DataFrame -> DataFrame`` function; I/O lives at the edges
(``dropledger.sources`` and ``dropledger.plans.warehouse``) and ready-made jobs
over a folder of Parquet tables live in ``dropledger.jobs``.
"""

__version__ = "0.1.0"
