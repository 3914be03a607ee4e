"""Tests for the meterlake library."""

import pytest

pytest.register_assert_rewrite("tests.support")
