"""Date and threshold parameters for the predefined queries."""

from datetime import date, datetime

from riskframe.models.validation import TimeSplit
from riskframe.months import MonthRange, Period

RUN_DATE = date(2021, 7, 1)
HISTORY_MONTHS = MonthRange(201201, 202106)
LAST_YEAR = MonthRange(202007, 202106)

SNAPSHOT_SERIES = (date(2021, 4, 1), date(2021, 5, 1), date(2021, 6, 1))
INVENTORY_MONTHS = (*MonthRange(201811, 201902), *MonthRange(202105, 202108))

# Batches arrive out of order and the last one is replayed, as can happen after an outage.
MERGE_START = date(2020, 1, 1)
MERGE_BATCHES = (
    MonthRange(202001, 202006),
    MonthRange(202101, 202106),
    MonthRange(202007, 202012),
    MonthRange(202007, 202012),
)

SPLIT = TimeSplit(date(2017, 1, 1), date(2019, 1, 1), date(2019, 6, 1))
FIRST_YEAR_SPLIT = TimeSplit(date(2017, 1, 1), date(2020, 1, 1), date(2020, 6, 1))
BACKTEST_MONTHS = MonthRange(201901, 201905)
FIRST_NEW_MONTH = 201906
SINCE_TRAINING = Period(SPLIT.train_start, datetime.max)

STORED_RUN_DATES = (date(2019, 6, 1), date(2020, 6, 1))
AGENT_LAG_MONTHS = 1
OTHER_LABEL = "label2"
EVALUATION_PERIOD = Period(date(2019, 6, 1), date(2020, 6, 1))

TOLERATED_CLAIM_RATE = 0.08
