"""Treasury reconciliation and inventory analytics on Spark DataFrames.

The package turns raw treasury-desk inputs (balance snapshots, manual
corrections, client quote requests, ledger mutations, reward flows and a price
feed) into reconciliation reports: netted and corrected positions, equity
attribution per asset bucket, breaks not explained by expected reward flows,
account income, a per-asset history of differences, and an open-inventory
monitor that runs in batch or as a Structured Streaming job.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own functions; no transform collects data to the driver.
"""

from deskrecon.config import DeskConfig, DEFAULT_CONFIG

__all__ = ["DeskConfig", "DEFAULT_CONFIG"]
