"""Streaming jobs that incrementally update tables as mail and statements arrive.

Each job has a ``start`` function that returns the running query and a ``read`` function for its
table. A job stores all of its data, including its checkpoint, in one output directory, and can be
stopped and restarted at any time without losing or duplicating rows.

Feed rows can arrive weeks late and must still be counted, so no watermark could safely evict their
state. State is therefore kept in date-partitioned tables instead of the executors' state stores.
Each micro-batch reads only the relevant date partitions and writes only the incoming keys.
"""
