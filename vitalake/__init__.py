"""vitalake: a Spark-native privacy lake for health readings.

Lands JSON reading lines by arrival date, replaces patient ids with salted
SHA-256 pseudonyms, splits valid readings from quarantined ones, loads a lake
and a warehouse table in a way that is safe to repeat, and carries out
erasure requests in bulk by rewriting only the partitions they touch.
Everything is expressed as DataFrame transformations so Catalyst can prune,
push down and pipeline the work.
"""

__version__ = "0.1.0"
