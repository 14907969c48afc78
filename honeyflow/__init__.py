"""honeyflow: a Spark-native engine that labels network flows with honeypot evidence.

The library turns honeypot firewall logs and NetFlow captures into a labeled
intrusion dataset, and reports on, splits, trains on and evaluates that dataset.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows; ``honeyflow.plans`` wires them into
jobs that read the tables from a folder.
"""

from honeyflow.rules import Rules

__all__ = ["Rules"]
