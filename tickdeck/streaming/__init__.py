"""Structured Streaming jobs with event-time watermarks and checkpointed state.

The watermark rule of the tick feed is defined for each arrival batch, while one
trigger may read many of them. Two streams are therefore chained (``arrivals``): the
first judges lateness batch by batch and passes ticks on, the second keeps
everything else in Spark's own state.

- ``symbols``: what is carried for each symbol, and the rows that become final.
- ``indicators``, ``bars``, ``dashboard``, ``feed``: the live jobs.
- ``sinks``: exactly-once batch writes, latest quotes, store upserts.
- ``epochs``: numbered outputs with a commit log, so a retried micro-batch changes nothing.
- ``rate``: the rate-source job that stamps batches with processing time.
"""
