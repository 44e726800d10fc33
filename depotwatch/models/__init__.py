"""Jobs that fit models to historical data. Predictive jobs train only on data before a ``cutoff``."""

from datetime import UTC, datetime

DEFAULT_CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)
