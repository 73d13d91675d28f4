"""Business constants shared by load jobs, audits and synthetic data generators."""

from datetime import date

# Default range of the date dimension. Stored age groups are computed as of the end date.
CALENDAR_START = date(2014, 1, 1)
CALENDAR_END = date(2026, 12, 31)
AS_OF = CALENDAR_END

# Default range used when maintenance extends the date dimension.
EXTENDED_START = date(2010, 1, 1)
EXTENDED_END = date(2030, 12, 31)

# Inclusive bounds for a regular sale.
UNIT_PRICE_RANGE = (6, 30)
TICKETS_RANGE = (1, 6)

# Starting value for sequential transaction IDs.
FIRST_TRANSACTION_ID = 10_000_000

# Promotion type that never has a discount. This is a literal string, not a null.
NO_DISCOUNT_TYPE = "None"

# Maximum number of fact rows per output file.
ROWS_PER_FILE = 200_000

# Random seed for reproducible results.
SEED = 42
