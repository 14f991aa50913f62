"""Default parameters of the jobs: the first quarter of 2024, as of its last day."""

import datetime as dt

START = dt.date(2024, 1, 1)
END = dt.date(2024, 3, 31)
AS_OF = dt.date(2024, 3, 31)
