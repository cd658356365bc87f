"""ledgerlens: customer lifetime value analytics on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so the same code runs on a laptop or on a cluster:

* ``sources``   - readers and writers for purchase ledgers, uploads and profiles
* ``functions`` - column expressions: rounding, strict parsing, labels, hashing
* ``operators`` - cleaning, customer metrics, value profiles, tiers, reports,
                  ranking, quality checks, what-if scenarios, upload scoring
* ``plans``     - end-to-end jobs over a folder of tables (one per query)
* ``streaming`` - incremental ledger merge and live metrics
"""

from ledgerlens.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
