"""Structured Streaming jobs over landed pages and staged deliveries.

Each job reads a folder (or glob) of Parquet files, or the live source, as a stream, handles
every micro-batch with the same batch plans the warehouse refresh uses
(``foreachBatch``), keeps its progress in a checkpoint folder and writes only
idempotent changes, so a restart after a stop neither repeats nor loses rows.
With ``available_now`` a run processes everything that has landed and stops.
"""
from dropledger.streaming.ledger import restate_late_orders, streaming_fact_load, streaming_ledger_refresh

__all__ = [
     "restate_late_orders", "streaming_fact_load", "streaming_ledger_refresh",
]
