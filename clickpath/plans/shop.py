"""The shop's fixed analysis parameters: cutoff date, test pages and test windows.

Operators take these as arguments; only the named analyses in ``plans`` fix
them. Dates are zoneless and a bare date means midnight.
"""

from __future__ import annotations

from clickpath.functions.windows import TimeRange, before, between_exclusive, between_inclusive

# Paid search source and campaign compared in the traffic questions.
GSEARCH = "gsearch"
BSEARCH = "bsearch"
NONBRAND = "nonbrand"
BRAND = "brand"

# Sessions created before this date are the population of the trend questions.
CUTOFF = "2012-11-27"
BEFORE_CUTOFF = before(CUTOFF)

# Landing-page test: old home page against the new lander for paid nonbrand traffic.
HOME = "/home"
LANDER = "/lander-1"
LANDER_COHORT_WINDOW = before("2012-07-28")
LANDER_FUNNEL_WINDOW = between_inclusive("2012-06-19", "2012-07-28")
LANDER_DAILY_WINDOW = TimeRange("2012-06-19", "2012-07-28")

# Billing-page test: old billing page against the new one, all traffic.
BILLING = "/billing"
BILLING_2 = "/billing-2"
BILLING_TEST_WINDOW = between_exclusive("2012-09-10", "2012-11-10")
BILLING_RECENT_WINDOW = between_inclusive("2012-10-27", "2012-11-27")

# Funnel pages of the landing-page test, in step order.
PRODUCTS = "/products"
PRODUCT_DETAIL = "/product-detail"
PRODUCT_DETAIL_2 = "/product-detail-2"
CART = "/cart"
SHIPPING = "/shipping"
THANK_YOU = "/thank-you"
