"""Incremental ledger processing with Structured Streaming.

Ledger rows arrive in files, in ``ingested_at`` order, with copies and late rows. These
jobs keep derived tables current:

* ``merge_ledger_stream``   - a deduplicated ledger keyed by transaction_id that keeps
  each transaction's first arrival;
* ``customer_metrics_stream`` - revenue, purchases and first/last date per customer;
* ``monthly_revenue_stream``  - revenue, purchases and buyers per calendar month;
* ``purchase_days_stream``    - customers who stay away much longer than usual;
* ``restatement_stream``      - how each month's revenue grew as late rows arrived.

Every job keeps its progress and state in a checkpoint folder, so a restart resumes
from the last committed batch. Sinks append each micro-batch into its own
``batch_id=<n>`` folder; a replayed batch adds identical rows there, and readers resolve
the latest version of each key, so replays change nothing and nothing is deleted.
Every few batches the latest versions are written as a snapshot, from which readers start.
"""

from ledgerlens.streaming.ledger import (
    customer_metrics_stream,
    ledger_source,
    ledger_table_source,
    merge_ledger_stream,
    monthly_revenue_stream,
    read_customer_metrics,
    read_merged_ledger,
    read_monthly_revenue,
    run_to_completion,
)
from ledgerlens.streaming.watch import (
    purchase_days_stream,
    read_overdue_customers,
    read_restatements,
    restatement_stream,
)

__all__ = [
    "customer_metrics_stream", "ledger_source", "ledger_table_source", "merge_ledger_stream", "monthly_revenue_stream",
    "read_customer_metrics", "read_merged_ledger", "read_monthly_revenue", "run_to_completion",
    "purchase_days_stream", "read_overdue_customers", "read_restatements", "restatement_stream",
]
