"""Synthetic shop data small enough to verify by hand. Customer 30 has two locations, and one sale has no matching customer or product."""

from datetime import date

from starloom.schemas import CATEGORIES, CUSTOMERS, LOCATIONS, PRODUCTS, SALES

SHOP_TABLES = {
    CUSTOMERS: [
        (30, "C30", "Cy", "Oak", "S", "M", None),
        (10, "C10", "Al", "Elm", "M", None, None),
    ],
    PRODUCTS: [
        (1, "AA-BB-P-1", "Tent", "5", "M", date(2021, 1, 1), date(2021, 12, 31)),
        (2, "AA-BB-P-1", "Tent II", "6", "M", date(2022, 1, 1), None),
    ],
    SALES: [
        ("SO1", "P-1", 30, 20210501, 0, 0, 20, 2, 10),
        ("SO2", "P-9", 99, 0, 0, 0, 7, 1, 7),
    ],
    LOCATIONS: [("C-30", "US"), ("C-30", "DE")],
    CATEGORIES: [("AA_BB", "Shelter", "Tents", "Yes")],
}
