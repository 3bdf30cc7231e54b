"""starmart: a Spark-native star-schema warehouse for business reviews and check-ins.

The package builds fact and dimension tables from raw review, reviewer, elite-year,
business and check-in sources, keeps a pre-aggregated review cube current in batch
or from a stream, answers roll-up, drill-down and dice reports over it, and profiles
columns to choose table layouts.  Everything is expressed with DataFrame and Spark SQL
operations so that Catalyst plans the work and executors run it.
"""

__all__ = ["schemas", "session"]
