"""Business constants of the customer warehouse."""

from __future__ import annotations

import datetime as dt

# Source system code -> subsidiary account id (the source is the subsidiary).
SOURCE_ACCOUNTS = {
    "1000": 1000,
    "2000": 2000,
    "3000": 3000,
    "4000": 4000,
    "n5000": 5000,
    "s5000": 5001,
    "6000": 6000,
    "7000": 7000,
}

# Sources whose local customer ids are text ("KH" + digits); the others are digits.
TEXT_ID_SOURCES = ("3000", "7000")

# Sources whose own province and city fields are trusted.
GEO_TRUSTED_SOURCES = ("1000", "3000")

# Sources scanned for customers the crosswalk does not know yet.
DISCOVERY_SOURCES = ("1000", "2000", "3000", "4000", "n5000", "6000", "7000")

# Filler for missing descriptive text ("other").
FILL_TEXT = "其他"

# Type code used for a missing source customer type.
MISSING_TYPE_CODE = "-1"

# Days without an own-brand purchase after which a customer counts as churned.
CHURN_DAYS = 90

# Spend tier cuts: below the first is tier 1, between the cuts tiers 2 and 3.
TIER_CUTS = (10000, 100000, 1000000)

# Ledger summary text of a sale settlement movement (leading space included).
SALE_SETTLEMENT_SUMMARY = " 销售结算"

# Ledger entry origin that marks a reversal.
REVERSAL_ORIGIN = 4

# Product id that the settlement fact gives to unmapped products.
UNMAPPED_PRODUCT_ID = 184715

# Customer id for a source customer missing from the crosswalk.
UNMAPPED_CUSTOMER_ID = 0

# Start of the warehouse history; also the anchor of cube date buckets.
HISTORY_START = dt.date(2016, 10, 1)

# Municipalities whose districts hang directly below them.
MUNICIPALITIES = ("北京市", "重庆市", "天津市", "上海市")

# Highest area id of a province; a node whose parent is a province is a city.
MAX_PROVINCE_ID = 33
