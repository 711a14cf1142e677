"""Advertiser and reporting dates used by the plans."""

ADVERTISER = "apple"
WEEK_START = "20190101"
WEEK_END = "20190107"
NEXT_WEEK_START = "20190108"
NEXT_WEEK_END = "20190114"
