"""Default parameters of the study."""

# Payroll codes for the value types and the calculation basis used in the analysis.
WAGE_VALUE_TYPE = 5958
HEADCOUNT_VALUE_TYPE = 7310
ANALYSED_BASIS = 100

# Name prefixes that identify the staple foods and the home country.
STAPLES = {"milk": "Mlék", "bread": "Chléb"}
HOME_COUNTRY_PREFIX = "Czech"

# Labels for year-over-year wage trends: decline, flat and growth.
WAGE_TREND_LABELS = ("meziroční pokles", "meziroční stagnace", "meziroční růst")

# Percentage points by which price growth must exceed wage growth for the gap to be flagged.
GAP_THRESHOLD = 10

# Lags, in years, by which GDP growth may lead wages and prices.
GDP_LAGS = (0, 1)

# The price store reports rows received at or after this timestamp as recently added.
RECENT_START_TIMESTAMP = "2023-01-01 00:00:00"

DEFAULT_SEED = 0
