"""Default business settings. Every function that uses one also takes it as an argument."""

# State filter for single-state jobs.
STATE = "CA"

# Per-unit overage and underage costs, as fractions of the shelf price.
HOLDING_COST_RATE = 0.02
LOST_MARGIN_RATE = 0.30

# Safety stock z-score for a service level of about 95 percent.
SERVICE_LEVEL_Z = 1.65

# The multiplier policy stocks this multiple of the forecast.
STOCK_MULTIPLIER = 1.2

# The holdout starts this many days before the last usable date.
HOLDOUT_DAYS = 28

# A string column with fewer distinct values than this is treated as categorical.
CATEGORY_LIMIT = 500

SEED = 42

# Size of the boosted tree model for routine jobs. The README compares it with larger models.
SCORING_ROUNDS = 30
SCORING_DEPTH = 6

# Message template shown to store staff, who read Spanish.
ACTION_TEMPLATE = "El sistema recomienda mantener %d unidades en stock."
