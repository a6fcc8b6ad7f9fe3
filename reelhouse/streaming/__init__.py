"""Structured Streaming versions of the decision, dedup, rate, resolver and probe jobs.

Every query checkpoints its state and progress; sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writes keyed by batch id, so a
restart from the checkpoint neither loses nor repeats rows.
"""
