"""Statistical models of restaurants and reviews, fitted with aggregates or MLlib and applied on the executors."""

from datetime import date

# Time-based split: models evaluated on later reviews train only on those before this date.
TRAINING_CUTOFF = date(2023, 1, 1)

# Default rating when no data is available.
NEUTRAL_STARS = 3.0
