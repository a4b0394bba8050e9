"""Streaming jobs. Each streams its source tables' files and incrementally updates a stored table.

Uploads can arrive days late, duplicated and out of order, and none may be lost. A watermark would
drop late data, and a state store without one would grow unbounded. The jobs therefore keep their
state in Parquet tables partitioned by period and machine bucket, and each micro-batch rewrites only
the affected partitions. Rerunning a job with the same ``output_root`` resumes it.
"""
