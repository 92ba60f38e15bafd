"""Small input tables for tests. All rows, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from shelfwright.operators.projection import create_literal_df
from shelfwright.queries.workspace import RATING_SCHEMA, REQUEST_SCHEMA
from shelfwright.schemas import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    FOREST_SCHEMA,
    INDEX_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_SCHEMA,
    record,
)

SCHEMAS = {
    "raw_listings": EXPORT_SCHEMA,
    "listing_csv_lines": record(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "stored_listings": STORED_SCHEMA,
    "listing_messages": MESSAGE_SCHEMA,
    "search_index": INDEX_SCHEMA,
    "product_dictionary": record(
        product_id_indexed=LongType(), product_id=StringType()
    ),
    "user_dictionary": record(user_id_indexed=LongType(), user_id=StringType()),
    "review_dictionary": record(review_id_indexed=LongType(), review_id=StringType()),
    "price_model": FOREST_SCHEMA[:-1],
    "similarity_requests": REQUEST_SCHEMA,
    "user_ratings": RATING_SCHEMA,
}
HEADER = ",".join(EXPORT_COLUMNS)
START = datetime(2025, 3, 3, tzinfo=UTC)


def frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return create_literal_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for a default price model."""
    rows_by_table = {"price_model": make_forest_nodes(), **rows_by_table}
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_export_row(
    review: str | None, product: str | None = "P1", **overrides
) -> dict:
    return {
        "product_id": product,
        "product_name": "Cable",
        "category": "Wires|Cables",
        "discounted_price": "₹399",
        "actual_price": "₹1,099",
        "discount_percentage": "64%",
        "rating": "4.2",
        "rating_count": "7,429",
        "about_product": "usb cable",
        "user_id": "U1",
        "user_name": "Guest",
        "review_id": review,
        "review_title": "Fine",
        "review_content": "It works",
        "img_link": "img",
        "product_link": "link",
        **overrides,
    }


def make_listing(
    review: int, product: int | None = 0, text: str = "usb cable", **overrides
) -> dict:
    return {
        "review_id_indexed": review,
        "product_id_indexed": product,
        "user_id_indexed": review % 3,
        "product_name": f"Product {product}",
        "discounted_price": 100.0 + review % 7,
        "actual_price": 200.0 + review % 11,
        "discount_percentage": 50.0,
        "rating": 4.0,
        "rating_count": 10,
        "about_product": text,
        "user_name": "Guest",
        "review_title": "Fine",
        "review_content": "It works",
        "category_list": ["Wires", "Cables"],
        "object_id": f"doc{review}",
        **overrides,
    }


def message(
    offset: int, payload: dict | bytes | None, minutes: float = 0, key=b"k"
) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    sent_at = START + timedelta(minutes=minutes)
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "msg_key": key,
        "msg_value": value,
    }


def make_forest_nodes() -> list[dict]:
    """Build a forest with a single-leaf tree, one split on each of three features, and a deep list-price tree."""
    nodes = []

    def add_subtree(tree_no: int, spec: float | tuple, is_root: bool = False) -> int:
        node = {
            "node_id": 1000 - 7 * len(nodes),
            "tree_no": tree_no,
            "is_root": is_root,
        }
        nodes.append(node)
        if isinstance(spec, tuple):
            feature, threshold, left, right = spec
            child_ids = (add_subtree(tree_no, left), add_subtree(tree_no, right))
            price = -1.0
        else:
            feature = 0
            threshold = 0.0
            child_ids = (node["node_id"],) * 2
            price = spec
        node.update(feature_no=feature, threshold=threshold, node_price=price)
        node.update(is_leaf=price >= 0, left_node=child_ids[0], right_node=child_ids[1])
        return node["node_id"]

    deep_tree = 999.0
    for threshold in range(210, 198, -1):
        deep_tree = (0, float(threshold), float(threshold), deep_tree)
    tree_specs = [
        50.0,
        (1, 4.0, 10.0, (2, 16777216.0, 20.0, 30.0)),
        (3, 0.0, 1.0, 2.0),
        deep_tree,
    ]
    for tree_no, spec in enumerate(tree_specs):
        add_subtree(tree_no, spec, is_root=True)
    return nodes


def make_edge_case_rows() -> dict[str, list[dict]]:
    lines = [
        'P1,"a ""b"", c",A|B,1,2,3,4,5,back\\slash,U1, padded ,R1,say "hi","",x,y',
        "P1,n,A,1,2,3,4,5,d,U1,u,R2,t,c,x,y,one,too,many",
        "P1,n,A,1,2,3,4,5,d,U1,u,R2,t,c,x,y,one,too,many",
        'P2,n,A,1,2,3,4,5,d,U2,u,R3,t,"never closed, at all',
        "#P3,n,A,1,2,3,4,5,d,U2,u,R4,t,c",
        "short,record",
        "",
        " \t ",
        ",,,",
        HEADER,
    ]
    files = {"a.csv": [HEADER, *lines], "b.csv": [HEADER], "c.csv": [HEADER, lines[0]]}
    requests = [
        (1, "CABLE\tusb usb"),
        (1, ""),
        (None, None),
        (99, "new"),
        (3, " größe "),
        (7, "x"),
    ]
    ratings = [
        (1, 1, 5),
        (1, 1, 4),
        (1, 1, 1),
        (None, 1, 2),
        (2, None, 5),
        (9, 9, 3),
        (1, 2, 40),
    ]
    return {
        "raw_listings": _make_edge_case_export(),
        "listing_csv_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, file_lines in files.items()
            for line_no, text in reversed(list(enumerate(file_lines, 1)))
        ],
        "stored_listings": _make_edge_case_listings(),
        "search_index": _make_edge_case_index(),
        "listing_messages": _make_edge_case_messages(),
        "product_dictionary": [
            {"product_id_indexed": index, "product_id": raw_id}
            for index, raw_id in [(0, "P2"), (4, "P1"), (2, "gone")]
        ],
        "review_dictionary": [
            {"review_id_indexed": index, "review_id": raw_id}
            for index, raw_id in [
                (1, "R1"),
                (2, "R2"),
                (3, "gone"),
                (4, ""),
                (77, "R3"),
            ]
        ],
        "similarity_requests": [
            {"request_id": request_id, "product_id_indexed": anchor, "phrase": phrase}
            for request_id, (anchor, phrase) in enumerate(requests)
        ],
        "user_ratings": [
            dict(zip(RATING_SCHEMA.names, (n, *r))) for n, r in enumerate(ratings)
        ],
    }


def _make_edge_case_export() -> list[dict]:
    numeric_strings = [
        "-5",
        "1e3",
        "Rs. 499",
        "1.2.3",
        ".",
        ".5",
        "5.",
        "",
        None,
        "४९९",
        "12\n",
        "9" * 45,
    ]
    numeric_strings += [
        "3,000,000,000",
        "2147483647",
        "₹1,24,500.50",
        "1,24",
        "0" * 30 + "7",
    ]
    return [
        *[make_export_row("R1")] * 12,
        make_export_row("R1", img_link=None),
        make_export_row("R1", "P0", rating=None),
        make_export_row("R2", "P2", discounted_price="₹9"),
        make_export_row("R2", "P2", discounted_price="₹10"),
        make_export_row("R3", "P3", product_name="\U0001f50b", user_id=""),
        make_export_row("R3", "P3", product_name="～", user_id=""),
        make_export_row("R4", "P3", about_product="long " * 4000 + "a"),
        make_export_row("R4", "P4", about_product="long " * 4000 + "b"),
        make_export_row("r1", "p1", category=""),
        make_export_row("R1 ", "10", category="| a ||"),
        make_export_row("", "", category=None),
        make_export_row("", "9", user_name=""),
        make_export_row(None, "lonely"),
        make_export_row(None, "P1"),
        make_export_row("R4", None),
        dict.fromkeys(EXPORT_COLUMNS),
        *(
            make_export_row(f"A{n}", actual_price=text)
            for n, text in enumerate(numeric_strings)
        ),
        *(
            make_export_row(f"C{n}", rating_count=text)
            for n, text in enumerate(numeric_strings)
        ),
    ]


def _make_edge_case_listings() -> list[dict]:
    null_fields = dict.fromkeys(name for name in make_listing(0) if "_id" not in name)
    return [
        *(make_listing(review) for review in range(30, 45)),
        make_listing(2, 1, "a later review with other words"),
        make_listing(
            1, 1, "USB  cable,\tFast \n", discounted_price=399.0, rating_count=16777217
        ),
        make_listing(
            3, 2, "fast\x0bcable,\rusb", category_list=[], discounted_price=5.0
        ),
        make_listing(4, 3, "", category_list=[None, "x"], discounted_price=0.0),
        make_listing(
            5,
            4,
            " \t\n",
            product_name='say "hi"\\\n\x00\N{LINE SEPARATOR}',
            rating=43.0,
        ),
        make_listing(6, 5, **null_fields),
        make_listing(7, 6, " Größe ÉTÉ\xa0x 耐用 \U0001f50b", category_list=["Wires "]),
        make_listing(
            8, 7, "x " * 5000 + "usb", rating_count=2**31 - 1, actual_price=1e-30
        ),
        make_listing(
            -9, -8, "cable USB", discount_percentage=0.0, category_list=["Plugs"]
        ),
        make_listing(
            2**40,
            2**41,
            "usb usb cable cable",
            user_id_indexed=2**42,
            actual_price=3e38,
        ),
    ]


def _make_edge_case_index() -> list[dict]:
    return [
        *(make_listing(review, optimized_price=103.0) for review in range(30, 40)),
        make_listing(40),
        make_listing(
            41, category_list=["Cables", "Wires"], img_link="kept", optimized_price=1.0
        ),
        make_listing(6, 5, "kept where the update is null", optimized_price=2.0),
        make_listing(
            20,
            None,
            rating=5.0,
            discount_percentage=100.0,
            category_list=["a|b", None, ""],
        ),
        make_listing(
            21,
            9,
            rating=5.5,
            actual_price=None,
            product_name=None,
            category_list=["a", "b"],
        ),
        make_listing(
            22,
            9,
            rating=None,
            actual_price=1.0,
            discount_percentage=-1.0,
            category_list=[],
        ),
        make_listing(23, 10, discounted_price=None, discount_percentage=19.999998),
        {"review_id_indexed": 24},
    ]


def _make_edge_case_messages() -> list[dict]:
    def make_price_update(
        review: int, product: int, price: float | None, **fields
    ) -> dict:
        ids = {"review_id_indexed": review, "product_id_indexed": product}
        return {**ids, "discounted_price": price, **fields}

    timed_payloads = [
        (0, make_price_update(30, 0, 1e30, category_list=["Wires"], user_name="first")),
        (
            1,
            make_price_update(
                31, 0, 10, category_list=["Wires"], about_product="usb cable"
            ),
        ),
        (
            1,
            make_price_update(
                31, 0, 10, category_list=["Wires"], about_product="usb cable"
            ),
        ),
        (
            29,
            make_price_update(
                50, 0, 10.0000001, category_list=["Moved"], actual_price=205
            ),
        ),
        (
            31,
            make_price_update(
                51, 1, 0, category_list=[None], rating=4.0, extra={"rating": "x"}
            ),
        ),
        (21, None),
        (20.9, b""),
        (200, b"\xff{}"),
        (-70, b'{"review_id_indexed": 1} trailing'),
        (200, b"[]"),
        (200, {"review_id_indexed": 1.0}),
        (200, {"review_id_indexed": 1, "user_name": 5}),
        (200, {"review_id_indexed": 1, "rating_count": 2**31}),
        (200, {"review_id_indexed": 1, "category_list": ["a", 1]}),
        (200, {"Review_id_indexed": 1}),
        (
            1,
            make_price_update(
                31, 0, 10, category_list=["Wires"], about_product="usb cable"
            ),
        ),
        (21, None),
        (21, b""),
        (
            189,
            make_price_update(
                30, 0, 0.25, category_list=["Wires"], user_name=None, review_title=""
            ),
        ),
        (190, make_price_update(50, 0, None, category_list=[])),
        (201, make_price_update(2**40, 1, -3.5, about_product="")),
        (201, None),
    ]
    keys = [b"a", None, b"b", b"b", b""]
    return [
        message(10 * n - 20, payload, minutes, keys[int(minutes) % len(keys)])
        for n, (minutes, payload) in enumerate(timed_payloads)
    ][::-1]
