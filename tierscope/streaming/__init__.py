"""Tables maintained incrementally from access log and inventory streams.

Log records can arrive weeks late and must still be counted, so no watermark could safely evict data from
Spark's state store. These streams keep their state in stored tables instead, partitioned by time where
possible, and each micro-batch accesses only the partitions it affects.
"""
