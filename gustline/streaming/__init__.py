"""Streaming jobs that incrementally update tables as files arrive.

Data may arrive arbitrarily late, so no watermark could bound Spark's state store. State is kept in keyed
tables instead. Each micro-batch identifies the affected keys, reruns the batch operators on only those
keys, and replaces their rows. This is idempotent, so restarts are safe.
"""
