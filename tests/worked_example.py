"""A synthetic day of traffic, small enough to compute top-2 rankings by hand."""

from tests.support import may_timestamp

DEPTH = 2

VIEWS = [
    *[("A", "p1", "2024-05-09")] * 3,
    *[("A", "p3", "2024-05-09")] * 2,
    *[("A", "p2", "2024-5-9")] * 2,
    *[("A", None, "2024-05-09")] * 4,
    ("B", "p1", "2024-05-09T23:10:00-03:00"),
    *[("Z", "p1", "2024-05-09")] * 5,
    ("A", "p4", "2024-05-03"),
    ("A", "p5", "2024-05-02"),
    ("A", "p1", "09/05/2024"),
    ("A", "p1", None),
]

ADS = [
    *[("A", "p4", "impression", "2024-05-09")] * 2,
    ("A", "p4", "click", "2024-05-09"),
    *[("A", "p1", "impression", "2024-05-09")] * 4,
    *[("A", "p1", "click", "2024-05-09")] * 2,
    *[("A", "p3", "click", "2024-05-09")] * 2,
    *[("B", "p1", "impression", "2024-05-09")] * 32,
    ("B", "p1", "click", "2024-05-09"),
    ("B", "p2", "other", "2024-05-09"),
    ("Z", "p1", "click", "2024-05-09"),
    ("A", "p4", "impression", "2024-05-03"),
]

TABLES = {
    "advertiser_ids": [("A",), ("B",), ("A",), ("C",)],
    "product_views": [(*view, may_timestamp(9)) for view in VIEWS],
    "ads_views": [(seq, *ad, may_timestamp(9)) for seq, ad in enumerate(ADS)],
}
