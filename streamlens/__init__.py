"""streamlens: search analytics and keyed text jobs for topic captures, built on Spark.

The library reads message-log topics (captured as tables, or live as streams),
cleans and enriches search events, finds trending keywords in event-time
windows with an exact zero-grace lateness rule, and runs the plain text jobs
(upper-case, reverse, per-record processors). Every job is a DataFrame
transformation, so the same code serves batch replays and Structured Streaming.
"""

__version__ = "0.1.0"
