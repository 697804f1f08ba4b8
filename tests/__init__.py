"""Test suite for firmweave."""

import pytest

pytest.register_assert_rewrite("tests.support")
