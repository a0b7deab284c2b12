"""Default dates for the named queries.

No result depends on the system clock, so every run is reproducible.
"""

from datetime import date

from shelfrank.functions.dates import DayRange

RUN_DATE = date(2024, 5, 15)
LANDING_RUN_DATE = date(2024, 5, 30)
DATABASE_RUN_DATES = (date(2024, 5, 30), date(2024, 5, 31), date(2024, 5, 30))
TODAY = date(2024, 5, 2)

LOGGED_DAYS = DayRange(date(2024, 5, 1), date(2024, 5, 28))
TRAINING_DAYS = DayRange(date(2024, 5, 1), date(2024, 5, 21))
LAST_WEEK = DayRange(date(2024, 5, 22), date(2024, 5, 28))
TRIAL_DAYS = DayRange(date(2024, 6, 3), date(2024, 6, 30))

FILE_RUN_DATES = DayRange(date(2024, 5, 14), date(2024, 5, 16))
BACKFILL_RUN_DATES = DayRange(date(2024, 5, 1), date(2024, 5, 29))
REPUBLISHED_DAYS = DayRange(date(2024, 4, 30), date(2024, 5, 4))
RECONCILED_DAYS = DayRange(date(2024, 5, 1), date(2024, 5, 4))
