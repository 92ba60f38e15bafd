"""DuckDB SQL equivalents of the loading queries."""

from shelfwright.queries.common_sql import (
    DICTIONARIES,
    LISTINGS,
    cleaning_ctes,
    expand_template,
    encoded,
    id_counts,
)
from shelfwright.schemas import (
    DOCUMENT_COLUMNS,
    EXPORT_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_ID_COLUMNS,
)

_DOCUMENT_SELECT_LIST = expand_template("@", DOCUMENT_COLUMNS)
_CSV_COLUMNS = ", ".join(
    f"fields[{position}] AS {name}" for position, name in enumerate(EXPORT_COLUMNS, 1)
)

_CSV_LANDING_CTES = rf"""
csv_fields AS (
    SELECT [nullif(CASE WHEN field[1] = '"'
                        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
           ] AS fields
    FROM listing_csv_lines WHERE line_no > 1 AND regexp_matches(line_text, '[^ \t-\r]')
),
landed AS (SELECT {_CSV_COLUMNS} FROM csv_fields)"""


def _extended_dictionary_ctes(used_indexes_table: str) -> str:
    """Build the `extended` dictionary CTE.

    Unseen ids from `id_counts` are assigned indexes above those in `used_indexes_table`.
    """
    return f"""
extended AS (
    SELECT *, false AS is_new FROM dictionaries
    UNION ALL
    SELECT id_column, raw_id,
           coalesce((SELECT max(t.id_index) FROM {used_indexes_table} t WHERE t.id_column = c.id_column), -1)
               + row_number() OVER (PARTITION BY id_column ORDER BY n_rows DESC, raw_id), true
    FROM id_counts c ANTI JOIN dictionaries USING (id_column, raw_id)
)"""


INGEST_LISTINGS_SQL = f"""
WITH {cleaning_ctes()}, {id_counts("survivors")}, {encoded("survivors", "id_counts")}
SELECT {_DOCUMENT_SELECT_LIST} FROM encoded"""

INGEST_CSV_EXPORT_SQL = f"""
WITH {_CSV_LANDING_CTES}, {cleaning_ctes("landed")}, {id_counts("survivors")}, {encoded("survivors", "id_counts")}
SELECT {_DOCUMENT_SELECT_LIST} FROM encoded"""

INCREMENTAL_INGEST_SQL = f"""
WITH {cleaning_ctes()}, {id_counts("survivors")}, {DICTIONARIES},
taken AS (
    SELECT id_column, id_index FROM dictionaries
    {expand_template("UNION ALL SELECT '@', @_indexed FROM stored_listings", RAW_ID_COLUMNS, " ")}
),
{_extended_dictionary_ctes("taken")}, {encoded("survivors", "extended")}
SELECT {_DOCUMENT_SELECT_LIST}, CASE WHEN review_id_indexed IN (SELECT review_id_indexed FROM stored_listings)
                         THEN 'replaced' ELSE 'inserted' END AS action
FROM encoded
UNION ALL
SELECT {_DOCUMENT_SELECT_LIST}, 'kept' FROM stored_listings ANTI JOIN encoded USING (review_id_indexed)"""

CSV_SCAN_SQL = f"WITH {_CSV_LANDING_CTES} SELECT * FROM landed"

PARSE_LISTING_FIELDS_SQL = f"""
WITH {cleaning_ctes()} SELECT review_id, product_id, {expand_template("@", NUMERIC_COLUMNS)}, category_list FROM parsed"""

INGEST_STAGE_COUNTS_SQL = f"""
WITH {cleaning_ctes()}
SELECT count(*) AS n_raw, count(*) FILTER (is_complete) AS n_complete,
       (SELECT count(*) FROM survivors) AS n_unique
FROM flagged"""

INGEST_REJECTS_SQL = f"""
WITH {cleaning_ctes()}
SELECT product_id, user_id, review_id,
       CASE WHEN is_complete THEN 'duplicate' ELSE 'incomplete' END AS reason, bad_columns
FROM flagged WHERE NOT (is_complete AND copy_no = 1)"""

DEDUP_REVIEWS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY review_id) AS n_copies
FROM raw_listings WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY {expand_template("@ NULLS FIRST", EXPORT_COLUMNS)}) = 1"""

LISTING_LOOKUP_SQL = f"""
WITH {LISTINGS} SELECT * FROM listings WHERE product_id_indexed = 0 AND user_id_indexed = 0"""

ID_DICTIONARIES_SQL = f"WITH {id_counts('raw_listings')} SELECT * FROM id_counts"

ENCODE_KNOWN_IDS_SQL = f"""
WITH {DICTIONARIES}, {encoded("raw_listings", "dictionaries")}
SELECT {expand_template("@", RAW_ID_COLUMNS)}, {expand_template("@_indexed", RAW_ID_COLUMNS)},
       {expand_template("(@ IS NOT NULL AND @_indexed IS NULL)::INTEGER", RAW_ID_COLUMNS, " + ")} AS n_unseen
FROM encoded"""

EXTEND_ID_DICTIONARIES_SQL = f"""
WITH {DICTIONARIES}, {id_counts("raw_listings")}, {_extended_dictionary_ctes("dictionaries")}
SELECT * FROM extended"""
