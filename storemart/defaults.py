"""Default dates for the predefined queries.

Models never read the system clock: ages, recency and future-date checks are relative to an as-of
date, so runs are reproducible. The CLI passes today's date instead.
"""

from datetime import date

AS_OF = date(2026, 3, 31)

# Earliest order date to merge when the order fact table exists but has no dated orders.
START_DATE = date(2024, 1, 1)
