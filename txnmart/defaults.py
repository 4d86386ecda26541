"""Default arguments for the built-in jobs.

These are constants rather than values derived from the current time, so job results are reproducible.
Each can be overridden with a keyword argument to any job that uses it.
"""

from datetime import UTC, datetime

# Reference time used as "now": later transactions are future-dated, and written rows are stamped with it.
AS_OF = datetime(2026, 4, 1, tzinfo=UTC)

# The feed whose watermark a load tracks.
FEED = "transactions"

# The run ID assigned to rows by jobs that perform a single load step.
RUN_ID = "00000000-0000-4000-8000-000000000001"

# Ingestion time boundaries used to split a backlog of raw rows into consecutive batches.
INGESTION_CUTOFFS = (datetime(2026, 2, 1, tzinfo=UTC), datetime(2026, 3, 1, tzinfo=UTC))

SEED = 42
