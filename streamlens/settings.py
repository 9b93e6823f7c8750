"""Defaults shared by the jobs: topic names, window size and trending threshold.

These are the values the search analytics application runs with; every job
takes them as parameters so a caller can change them.
"""

# Topic names of the application.
SEARCH_TOPIC = "raw-search-queries"
CLEANED_SEARCH_TOPIC = "search-queries"
TREND_TOPIC = "search-query-analytics"
UPPERCASE_INPUT_TOPIC = "input-text"
UPPERCASE_OUTPUT_TOPIC = "output-text"
ORDERS_TOPIC = "orders"
ORDERS_OUTPUT_TOPIC = "orders-analytics"
REVERSE_INPUT_TOPIC = "input-topic"
REVERSE_OUTPUT_TOPIC = "output-topic"

# Labels printed by the taps of the jobs.
ORDERS_INPUT_LABEL = "ordersStream"
ORDERS_OUTPUT_LABEL = "analyticsStream"

# Trending keywords: tumbling window length and minimum count, zero grace.
TREND_WINDOW_MS = 10_000
TREND_MIN_COUNT = 5

# Offsets per block when replaying a partition's clock in parallel.
CLOCK_BLOCK_OFFSETS = 1 << 20

# A side of a join is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
