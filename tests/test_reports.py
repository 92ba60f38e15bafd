"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from math import log, sqrt

import pytest

from shelfwright.queries import get_queries_by_name
from tests.samples import make_export_row, make_listing, message, write_tables
from tests.support import collect_sorted_rows


def document(
    review_id: int, product_id: int, discounted_price, optimized_price, **overrides
) -> dict:
    return make_listing(
        review_id,
        product_id,
        discounted_price=discounted_price,
        optimized_price=optimized_price,
        **overrides,
    )


ROWS = {
    "raw_listings": [
        make_export_row("R1"),
        make_export_row("R1", "P2", rating="-3"),
        make_export_row(
            "R2", "P2", discounted_price="102", actual_price="202", rating="4"
        ),
        make_export_row("R3", "P2"),
        make_export_row("R9", rating="none", user_name=""),
        make_export_row(None, rating=None),
    ],
    "stored_listings": [
        make_listing(1, 1, "red usb cable", discounted_price=60.0),
        make_listing(2, 2, "USB usb plug"),
        make_listing(
            4, 3, "red usb", discounted_price=70.0, category_list=None, rating=None
        ),
    ],
    "search_index": [
        document(1, 1, 60.0, 90.0, text="red usb cable"),
        document(2, 1, 10.0, 20.0, text="USB usb plug", product_name="Product 2"),
        document(5, 1, 80.0, None, rating=7.0, category_list=["Wires"]),
        document(8, 2, 50.0, 10.0, discount_percentage=100.0),
    ],
    "listing_messages": [
        message(
            0,
            {
                "review_id_indexed": 1,
                "actual_price": 201,
                "rating": 4,
                "rating_count": 10,
            },
        ),
        message(1, {"review_id_indexed": 2, "actual_price": 900, "rating_count": 10}),
        message(2, {"actual_price": 5}),
    ],
    "product_dictionary": [
        {"product_id_indexed": n, "product_id": f"P{n}"} for n in (0, 1, 2)
    ],
    "review_dictionary": [
        {"review_id_indexed": n, "review_id": f"R{n}"} for n in (1, 2, 4)
    ],
    "similarity_requests": [
        {"request_id": 0, "product_id_indexed": 2, "phrase": "usb"},
        {"request_id": 1, "product_id_indexed": 3, "phrase": "RED unknown"},
    ],
}

# IDF weights of terms in one and in two of the three products, and the cosine similarity of products 1 and 3.
RARE, COMMON = log(4 / 2), log(4 / 3)
EXPECTED_COSINE = COMMON / sqrt(RARE**2 + COMMON**2)

EXPECTED_ROWS = {
    "duplicate_review_conflicts": [("R1", 2, 2, 2, ["product_id", "rating"])],
    "heavy_ids": [
        ("product_id", "P1", 3, 6),
        ("product_id", "P2", 3, 6),
        ("review_id", "R1", 2, 5),
        *(("review_id", name, 1, 5) for name in ("R2", "R3", "R9")),
        ("user_id", "U1", 6, 6),
    ],
    "id_drift": [
        ("product_id", "P1", 1, 1, "P1"),
        ("product_id", "P2", 0, 2, "P0"),
        ("review_id", "R1", 0, 1, None),
        ("review_id", "R2", 1, 2, "R1"),
        ("review_id", "R3", 2, None, "R2"),
        ("user_id", "U1", 0, None, None),
    ],
    "export_change_report": [
        (
            "R1",
            "changed",
            [
                "actual_price",
                "discount_percentage",
                "discounted_price",
                "rating",
                "rating_count",
            ],
            60,
            399,
        ),
        ("R2", "changed", ["discount_percentage", "rating_count"], 102, 102),
        ("R3", "added", [], None, 399),
        ("R4", "removed", [], 70, None),
    ],
    "index_reconciliation": [
        (2, "stale", ["discounted_price", "product_id_indexed"]),
        (4, "missing", []),
        (5, "orphan", []),
        (8, "orphan", []),
    ],
    "dictionary_coverage": [
        ("product_id", 3, 1, 1),
        ("review_id", 3, 0, 2),
        ("user_id", 0, 0, 2),
    ],
    "category_price_rollup": [
        (1, "Wires", 4, 2, 50, 40, 4.75),
        (2, "Wires|Cables", 3, 2, 40, 40, 4),
    ],
    "product_summary": [
        (1, "Product 1", 3, 2, 10, 60, 80, 55),
        (2, "Product 2", 1, 1, 50, 50, 50, 10),
    ],
    "repricing_candidates": [
        ("Wires", 1, 2, 50, 10, -0.8),
        ("Wires", 2, 1, 60, 90, 0.5),
    ],
    "discount_rating_histogram": [
        (50, -1, 1, 1, 0),
        (50, 4, 2, 1, 2),
        (100, 4, 1, 1, 0),
    ],
    "reviewer_activity": [(1, 1, 1, 4, "Wires"), (2, 3, 2, 5, "Wires")],
    "price_outliers": [(2, 1, 10, 60)],
    "price_feature_drift": [
        ("actual_price", 0, 0, 1 / 2),
        ("discount_percentage", 0, 2, 1),
        ("rating", 1, 1, 1 / 2 - 1 / 3),
        ("rating_count", 0, 0, 0),
    ],
    # The four trees predict 50, 10, 2 (or 1 without a discount) and the list price (at least 199).
    "price_model_error": [
        ("", 1, 70, 66.5, 3.5, 3.5),
        ("Wires", 2, 81, 65.875, (5.75 + 36) / 2, sqrt((5.75**2 + 36**2) / 2)),
    ],
    "discount_sweep": [
        (product, discount, (61 + (discount > 0) + list_price) / 4)
        for product, list_price in ((1, 201), (2, 202), (3, 204))
        for discount in range(0, 100, 10)
    ],
    "missing_feature_impact": [
        ("actual_price", 3, -10 / 12, 10 / 12),
        ("discount_percentage", 3, -0.25, 0.25),
        ("rating", 2, 0, 0),
        ("rating_count", 3, 0, 0),
    ],
    "phrase_search": [(1, 1, 3, 1), (1, 2, 1, EXPECTED_COSINE)],
    "cheaper_alternatives": [(1, 1, 1, EXPECTED_COSINE, 60, 70)],
    "product_keywords": [
        *((1, 1, "cable", RARE), (1, 2, "red", COMMON), (1, 3, "usb", 0)),
        *(
            (2, 1, "plug", RARE),
            (2, 2, "usb", 0),
            (3, 1, "red", COMMON),
            (3, 2, "usb", 0),
        ),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables_dir = write_tables(tmp_path_factory.mktemp("few"), ROWS)
    return lambda name: get_queries_by_name()[name](spark, tables_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(run, name):
    assert collect_sorted_rows(run(name)) == [
        tuple(map(pytest.approx, row)) for row in EXPECTED_ROWS[name]
    ]


def test_raw_column_profile_reports_rating_and_user_name_stats(run):
    profile_df = run("raw_column_profile").filter(
        "column_name IN ('rating', 'user_name')"
    )
    assert collect_sorted_rows(profile_df) == [
        ("rating", 1, 0, 4, 4, 2, 2, "string"),
        ("user_name", 0, 1, 2, 5, 0, 0, "string"),
    ]


def test_number_parse_audit_reports_each_outcome(run):
    audit_df = run("number_parse_audit").filter("column_name = 'rating'")
    assert collect_sorted_rows(audit_df.drop("column_name")) == [
        ("missing", 1, None, None),
        ("plain", 3, 4, pytest.approx(4.2)),
        ("suspect", 1, 3, 3),
        ("unreadable", 1, None, None),
    ]


def test_renumber_index_remaps_ids_of_known_reviews(run):
    columns = (
        "review_id_indexed",
        "product_id_indexed",
        "user_id_indexed",
        "optimized_price",
    )
    assert collect_sorted_rows(run("renumber_index"), *columns) == [
        (0, 1, None, 90),
        (1, 1, None, 20),
    ]
