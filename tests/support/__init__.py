"""Shared test data builders and assertions. All names, addresses and figures are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
