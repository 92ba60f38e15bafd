"""Brute-force DuckDB reference SQL for the catalogue queries that have exact results."""

from shelfwright.queries.common_sql import WORD_VECTORS

PRODUCT_KEYWORDS_SQL = f"""
WITH {WORD_VECTORS}
SELECT id AS product_id_indexed,
       (row_number() OVER (PARTITION BY id ORDER BY round(weight, 9) DESC, word))::INTEGER
           AS position, word, weight
FROM weights QUALIFY position <= 5"""

SIMILAR_PRODUCT_PAIRS_SQL = f"""
WITH {WORD_VECTORS}
SELECT a.id AS product_a, b.id AS product_b, sum(a.unit * b.unit) AS similarity
FROM units a JOIN units b ON a.word = b.word AND a.id < b.id
GROUP BY ALL HAVING round(similarity, 9) >= 0.9"""


def _groups(table: str, node_col: str, edges_sql: str) -> str:
    """Build SQL that labels each node with the minimum id and size of its connected component."""
    return f"""
WITH RECURSIVE links (a, b) AS MATERIALIZED ({edges_sql}),
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach (node, other) AS (
    SELECT {node_col}, {node_col} FROM {table} WHERE {node_col} IS NOT NULL
    UNION SELECT node, b FROM reach JOIN both_ways ON a = other
)
SELECT node AS {node_col}, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY node"""


SIMILAR_PRODUCT_GROUPS_SQL = _groups(
    "stored_listings",
    "product_id_indexed",
    f"SELECT product_a, product_b FROM ({SIMILAR_PRODUCT_PAIRS_SQL})",
)

PRODUCT_VARIANT_GROUPS_SQL = _groups(
    "raw_listings",
    "product_id",
    """SELECT a.product_id, b.product_id FROM raw_listings a JOIN raw_listings b
       ON a.review_id = b.review_id AND a.product_id < b.product_id""",
)
