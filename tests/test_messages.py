import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewatlas.errors import InputError
from brewatlas.jobs.loads import load_checkins
from brewatlas.operators.messages import (
    CHECKIN_COLUMNS,
    CHECKIN_SCHEMA,
    decode_checkins,
    decode_updates,
    encode_checkins,
)
from brewatlas.sources.topics import MESSAGE_SCHEMA
from tests.odd_rows import MALFORMED_PAYLOADS
from tests.support import checkin, frame, message, collect_rows, update

BIGINTS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.text() | st.text('"\\,:{}/ a1\n')


def topic(spark, payloads):
    return frame(
        spark,
        [message(offset, 0, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_malformed_payloads_decode_as_invalid_with_null_fields(spark):
    decoded_df = decode_checkins(topic(spark, MALFORMED_PAYLOADS)).select(
        "valid", *CHECKIN_COLUMNS
    )
    assert collect_rows(decoded_df) == [(False, None, None, None, None)] * len(
        MALFORMED_PAYLOADS
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(BIGINTS, BIGINTS, TEXTS, TEXTS), min_size=30, max_size=60))
def test_checkins_round_trip_regardless_of_json_formatting(spark, checkins):
    encoded = [
        row.payload
        for row in encode_checkins(frame(spark, checkins, CHECKIN_SCHEMA)).collect()
    ]
    reformatted = [
        json.dumps(
            json.loads(text) | {"more": [{"style": 1}]}, indent=1, sort_keys=True
        )
        for text in encoded
    ]
    decoded_df = decode_checkins(topic(spark, encoded + reformatted)).select(
        *CHECKIN_COLUMNS
    )
    assert collect_rows(decoded_df) == sorted(2 * checkins)


def test_encoding_is_compact_and_does_not_escape_unicode_or_slashes(spark):
    row = encode_checkins(
        frame(spark, [(5, 7, 'Å "b"', "c/d")], CHECKIN_SCHEMA)
    ).first()
    assert (row.msg_key, row.payload) == (
        "7",
        r'{"timestamp":5,"city_id":7,"city_name":"Å \"b\"","style":"c/d"}',
    )


def test_updates_require_unquoted_non_negative_integers(spark):
    pairs = [
        (0, 0),
        (2**63 - 1, 10**18),
        (-1, 1),
        (1, -1),
        (1, "1"),
        (1, 1.5),
        (1, None),
        (1, 2**63),
    ]
    decoded_df = decode_updates(topic(spark, [update(*pair) for pair in pairs]))
    assert (
        collect_rows(decoded_df.filter("valid").select("city_id", "count")) == pairs[:2]
    )


def test_load_quarantines_malformed_payloads_or_fails_in_strict_mode(spark, tmp_path):
    messages_df = topic(spark, [checkin(1), "{broken"])
    with pytest.raises(InputError, match="offset 1"):
        load_checkins(messages_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    checkins_df, quarantine_df = load_checkins(messages_df, str(tmp_path))
    assert collect_rows(checkins_df) == [(0, 0, 1, "Town", "ale")]
    assert collect_rows(quarantine_df.select("log_offset", "payload")) == [
        (1, "{broken")
    ]
