"""Streaming jobs that incrementally update stored results as rows arrive.

Input may be days or weeks late and must not be dropped, so no watermarks are used. State is kept in
Spark's state store or in the output tables, and results do not depend on batch boundaries, arrival
order or restarts.

By default a job replays its input table: rows are delivered in three chunks, in arrival order, and
the stream restarts from its checkpoint for each chunk. With ``follow``, the job streams directly from the
table's folder, and each run with the same output processes only the files added since the previous run.
"""
