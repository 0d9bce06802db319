"""viewpulse: trending-video analytics on Spark.

Ingests landed API responses and legacy extracts into a video table and an
append-only snapshot history, enriches videos with channel attributes and
comment sentiment, and derives a feature/label table, a text corpus and
reports from them. Every step is a DataFrame transformation; jobs that write
take their table root and landing paths as arguments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
