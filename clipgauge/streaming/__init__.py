"""Structured Streaming jobs that incrementally update results as readings, actions and files arrive.

Rows can arrive days late and must all be counted, so no job uses a watermark. Without one, Spark can never evict
anything from its state store. Only the category report, whose state is tiny, uses the state store. The other jobs
keep their state in tables partitioned by week, and each batch reads and rewrites only the affected partitions.
"""
