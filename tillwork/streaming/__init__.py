"""Streaming jobs that update tables incrementally as feed files arrive.

Events can arrive arbitrarily late, so no stream uses a watermark or drops late data. Spark's state store
handles deduplication and running sums. State that late events may need to revise is stored in tables.
"""
