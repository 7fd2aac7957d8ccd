from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.llm.batches import lengths_to_offsets, to_list_array
from waybill.llm.varints import pack, unpack

NUMBERS = st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 2**14 - 1, 2**14])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS, max_size=9), max_size=9), st.booleans())
def test_pack_unpack_round_trip(rows, ascending):
    rows = [sorted(row) if ascending else row for row in rows]
    values = np.fromiter(chain.from_iterable(rows), np.int64)
    packed = pack(
        values, lengths_to_offsets(np.fromiter(map(len, rows), np.int64)), ascending
    )
    for start in (0, 1):
        values, offsets = unpack(packed[start:], ascending)
        assert to_list_array(offsets, values).to_pylist() == rows[start:]


def test_small_values_and_deltas_encode_to_one_byte():
    assert len(pack(np.arange(128), np.array([0, 128]))[0].as_py()) == 128
    assert (
        len(pack(np.arange(1000) * 100, np.array([0, 1000]), True)[0].as_py()) == 1000
    )
