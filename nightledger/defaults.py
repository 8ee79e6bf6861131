"""Default run parameters for the predefined queries. Override them with keyword arguments."""

from datetime import date, datetime

RUN_TIME = datetime(2024, 4, 5, 2, 30)

# Watermarks from previous nightly runs for the source tables and the daily files.
SOURCE_WATERMARK = datetime(2024, 3, 29, 2)
FILE_WATERMARK = date(2024, 3, 28)

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2024, 3, 22)

# The landing folder of the head office; all others belong to branches.
INBOX_FOLDER = "inbox"
