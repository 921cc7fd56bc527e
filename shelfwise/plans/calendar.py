"""The load calendar of the retail warehouse: nights, cut-offs and report dates.

These are the run parameters of the nightly jobs over the first quarter of 2024,
in one place so that every job and report agrees on them.
"""

from __future__ import annotations

import datetime as dt

# The three nightly CRM full extracts, at 02:00 local store time.
CRM_NIGHTS = (dt.datetime(2024, 3, 29, 2), dt.datetime(2024, 3, 30, 2), dt.datetime(2024, 3, 31, 2))
LAST_CRM_NIGHT = CRM_NIGHTS[-1]

# The quarter-end warehouse load, and the mid-quarter load that precedes it.
QUARTER_LOAD = dt.datetime(2024, 4, 1, 3)
MID_QUARTER_LOAD = dt.datetime(2024, 2, 15, 3)
MID_QUARTER_CUTOFF = dt.datetime(2024, 2, 15, 2)

# Extract and audit time of the quarter-end run.
QUARTER_EXTRACT = dt.datetime(2024, 4, 1, 2)

# The two product catalogue loads: before the year, and the quarter end.
PRODUCT_LOADS = (dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))
COST_AS_OF = dt.date(2024, 3, 31)

# Price alerts compare supplier costs in force at the start and the end of the quarter.
ALERT_FROM, ALERT_TO, ALERT_PERCENT = dt.date(2024, 1, 1), dt.date(2024, 3, 31), 10

# Nights on which the warehouse load runs one after another, with a gap before the last.
LOAD_NIGHTS = (*CRM_NIGHTS, dt.datetime(2024, 4, 16, 2))

# The date dimension covers three calendar years around the sales span.
DATE_DIM_START = dt.date(2023, 1, 1)
DATE_DIM_END = dt.date(2025, 12, 31)

# Sales span of the quarter.
SALES_START = dt.date(2024, 1, 1)
SALES_END = dt.date(2024, 3, 31)

# Nightly POS extract replay: first and last night, and the night after which it is stopped.
REPLAY_FIRST_NIGHT = dt.datetime(2024, 1, 2, 2)
REPLAY_LAST_NIGHT = dt.datetime(2024, 4, 16, 2)
REPLAY_STOP_AFTER = dt.datetime(2024, 2, 15, 2)
WATERMARK_FLOOR = dt.datetime(1900, 1, 1)


def nights(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, n = [], first
    while n <= last:
        out.append(n)
        n += dt.timedelta(days=1)
    return out
