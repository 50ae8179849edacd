"""Tests for the daybook package."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
