"""Tests for assert_rows_equal, the row comparison that the rest of the suite relies on."""

from decimal import Decimal

import pytest

from tests.support import assert_rows_equal


def test_ignores_row_order_and_float_rounding():
    assert_rows_equal([(None, 0.1 + 0.2), ("a", 1.0)], [("a", 1), (None, 0.3)])


@pytest.mark.parametrize(
    "found, wanted",
    [
        ([(1,), (1,)], [(1,)]),
        ([], [(1,)]),
        ([(0,)], [(None,)]),
        ([(0.0,)], [(None,)]),
        ([(None,)], [("",)]),
        ([(1.0,)], [(1.000001,)]),
        ([(float("nan"),)], [(1.0,)]),
        ([(Decimal("1.01"),)], [(Decimal("1.02"),)]),
        ([(1, 2)], [(1,)]),
    ],
)
def test_raises_on_mismatched_rows(found, wanted):
    with pytest.raises(AssertionError):
        assert_rows_equal(found, wanted)
