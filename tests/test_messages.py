"""Tests for payload encoding and decoding. The malformed payloads are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import lit

from shelfwright.operators.messages import (
    select_valid_messages,
    json_decode,
    json_encode,
)
from shelfwright.plans.messaging import compact_messages
from shelfwright.queries import messaging, steps
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DOCUMENT_COLUMNS,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    REVIEW_COL,
)
from tests.samples import frame, make_listing, message
from tests.support import collect_sorted_rows

ID_FIELD = b'"review_id_indexed":7'
EXPECTED_REJECT_REASONS = {
    b" \n{%s}\t\r" % ID_FIELD: None,
    b'{%s,"unknown":{"a":1,"a":[true]},"rating":null,"corrupt":1,"_seal":{}}'
    % ID_FIELD: None,
    b'{%s,"rating":1e999,"actual_price":123456789012345678901234567890}'
    % ID_FIELD: None,
    b'{%s,"category_list":[null,"a"],"Rating":"x"}' % ID_FIELD: None,
    b'{"review_id_inde\\u0078ed":7}': None,
    b'{"review_id_indexed":1,%s}' % ID_FIELD: None,
    b'{%s,"user_name":"5","review_title":"[true]","category_list":["{}"]}'
    % ID_FIELD: None,
    b'{%s,"user_name":"\xc3"}' % ID_FIELD: "not_utf8",
    b'{%s,"user_name":"\xed\xa0\x80"}' % ID_FIELD: "not_utf8",
    b" ": "not_object",
    b"null": "not_object",
    b'""': "not_object",
    b"17": "not_object",
    b"[{%s}]" % ID_FIELD: "not_object",
    b"{%s" % ID_FIELD: "not_object",
    b"{%s,}" % ID_FIELD: "not_object",
    b"{%s} x" % ID_FIELD: "not_object",
    b"{%s}{%s}" % (ID_FIELD, ID_FIELD): "not_object",
    b"{%s},{%s}" % (ID_FIELD, ID_FIELD): "not_object",
    b'{%s},{"_seal":"0"}]}' % ID_FIELD: "not_object",
    b'{}],"items":[{%s}' % ID_FIELD: "not_object",
    b'{%s}],"more":[{}' % ID_FIELD: "not_object",
    b"\xef\xbb\xbf{%s}" % ID_FIELD: "not_object",
    b"{'review_id_indexed':7}": "not_object",
    b'{%s,"rating":NaN}' % ID_FIELD: "not_object",
    b'{%s,"rating":01}' % ID_FIELD: "not_object",
    b'{%s,"unknown":"a\nb"}' % ID_FIELD: "not_object",
    b'{"rating":"four",%s' % ID_FIELD: "not_object",
    b'{%s,"rating":"4"}' % ID_FIELD: "wrong_type",
    b'{%s,"rating":"NaN"}' % ID_FIELD: "wrong_type",
    b'{%s,"rating":""}' % ID_FIELD: "wrong_type",
    b'{%s,"rating":true}' % ID_FIELD: "wrong_type",
    b'{%s,"rating":{"a":[1]}}' % ID_FIELD: "wrong_type",
    b'{%s,"rating_count":""}' % ID_FIELD: "wrong_type",
    b'{%s,"rating_count":12.0}' % ID_FIELD: "wrong_type",
    b'{%s,"rating_count":1e2}' % ID_FIELD: "wrong_type",
    b'{%s,"rating_count":2147483648}' % ID_FIELD: "wrong_type",
    b'{%s,"user_name":5}' % ID_FIELD: "wrong_type",
    b'{%s,"user_name":-1e999}' % ID_FIELD: "wrong_type",
    b'{%s,"user_name":1.5E-30}' % ID_FIELD: "wrong_type",
    b'{%s,"user_name":false}' % ID_FIELD: "wrong_type",
    b'{%s,"user_name":{"a":1,"a":2}}' % ID_FIELD: "wrong_type",
    b'{%s,"category_list":"a"}' % ID_FIELD: "wrong_type",
    b'{%s,"category_list":[["a"]]}' % ID_FIELD: "wrong_type",
    b'{"review_id_indexed":9223372036854775808}': "wrong_type",
    b'{"user_name":[]}': "wrong_type",
    b"{}": "no_id",
    b'{"review_id_indexed":null}': "no_id",
    b'{"source":{%s}}' % ID_FIELD: "no_id",
}


def collect_reject_reasons(spark, payloads) -> dict[bytes, str | None]:
    messages_df = frame(
        spark, [message(n, p) for n, p in enumerate(payloads)], MESSAGE_SCHEMA
    )
    return {
        bytes(row.msg_value): row.reason for row in json_decode(messages_df).collect()
    }


def reference_reject_reason(payload: bytes) -> str | None:
    def matches_type(value, data_type: str) -> bool:
        if data_type == "array<string>":
            return type(value) is list and all(
                item is None or type(item) is str for item in value
            )
        if data_type in ("int", "bigint"):
            limit = 2**31 if data_type == "int" else 2**63
            return type(value) is int and -limit <= value < limit
        return (
            type(value) is str if data_type == "string" else type(value) in (int, float)
        )

    try:
        fields = json.loads(payload.decode(), parse_constant=int)
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_object"
    if not isinstance(fields, dict):
        return "not_object"
    non_null_fields = (
        field for field in LISTING_SCHEMA if fields.get(field.name) is not None
    )
    if not all(
        matches_type(fields[field.name], field.dataType.simpleString())
        for field in non_null_fields
    ):
        return "wrong_type"
    return "no_id" if fields.get(REVIEW_COL) is None else None


def test_decode_reports_expected_reject_reasons(spark):
    assert (
        collect_reject_reasons(spark, [*EXPECTED_REJECT_REASONS, None, b""])
        == EXPECTED_REJECT_REASONS
    )


def test_fuzzed_payload_reject_reasons_match_reference_parser(spark):
    rng = random.Random(0)
    tokens = [bytes([byte]) for byte in b'{}[],:"\\ 01.e-\xff']
    tokens += [b"null", b'"rating"', b'"user_name"', b""]
    valid_payload = (
        b'{"user_name":"a","rating":4.5,%s,"category_list":["a",null],"rating_count":10}'
        % ID_FIELD
    )
    payloads = set()
    while len(payloads) < 5000:
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(tokens)
                + payload[pos + rng.choice([0, 1, 3]) :]
            )
        payloads.add(payload)
    assert collect_reject_reasons(spark, payloads) == {
        p: reference_reject_reason(p) for p in payloads
    }


def test_json_round_trip_preserves_listings(spark):
    listings = [
        make_listing(
            1, text='"rating":"Infinity" \\ \n\x00 \U0001f50b', actual_price=math.inf
        ),
        make_listing(
            2, rating=-math.inf, discounted_price=1e-45, category_list=[None, ""]
        ),
        {REVIEW_COL: -(2**63)},
    ]
    listings_df = frame(spark, listings, LISTING_SCHEMA)
    assert collect_sorted_rows(
        select_valid_messages(json_decode(json_encode(listings_df)))
    ) == collect_sorted_rows(listings_df)


def test_encode_omits_nan_fields(spark):
    listings_df = frame(
        spark,
        [{REVIEW_COL: 1, "rating": math.nan, "actual_price": 4.2}],
        LISTING_SCHEMA,
    )
    assert json.loads(json_encode(listings_df).first().msg_value) == {
        REVIEW_COL: 1,
        "actual_price": 4.2,
    }


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_each_stored_document_is_published_once(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    stored_df = Workspace(spark, tables_dir).listings
    published_df = messaging.publish_listings(spark, tables_dir)
    assert collect_sorted_rows(published_df, *DOCUMENT_COLUMNS) == collect_sorted_rows(
        stored_df, *DOCUMENT_COLUMNS
    )
    assert collect_sorted_rows(
        published_df, "msg_key", "msg_value"
    ) == collect_sorted_rows(steps.json_encode(spark, tables_dir))
    for row in published_df.collect():
        payload = json.loads(row.msg_value)
        non_null_fields = {
            name: row[name] for name in DOCUMENT_COLUMNS if row[name] is not None
        }
        assert row.msg_key == str(row[REVIEW_COL])
        assert row.field_names == sorted(payload) == sorted(non_null_fields)
        for name, value in non_null_fields.items():
            assert payload[name] == (
                pytest.approx(value) if type(value) is float else value
            )


def test_compaction_is_idempotent(spark, awkward_tables):
    messages_df = Workspace(spark, awkward_tables).messages
    compacted_df = compact_messages(messages_df).select(*MESSAGE_SCHEMA.names)
    assert compacted_df.exceptAll(messages_df).isEmpty()
    assert collect_sorted_rows(compact_messages(compacted_df)) == collect_sorted_rows(
        compacted_df.withColumn("n_superseded", lit(0))
    )


def test_decoded_columns_match_listing_schema(spark):
    messages_df = frame(spark, [message(0, {REVIEW_COL: 1})], MESSAGE_SCHEMA)
    assert select_valid_messages(json_decode(messages_df)).columns == [
        "msg_offset",
        "sent_at",
        *LISTING_COLUMNS,
    ]
