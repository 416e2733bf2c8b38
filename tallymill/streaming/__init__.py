"""Streaming jobs that incrementally update tables as files arrive.

Records can arrive arbitrarily late, so no watermark could safely expire state. These jobs keep no
state in Spark: each micro-batch is aggregated and merged into the stored table, the only state.
"""
