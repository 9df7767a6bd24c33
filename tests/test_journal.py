"""Calls to a provider made up for these tests, with a worker that dies on the way."""

import os
import time

import pytest
from scoutlake.operators.responses import retry_delay_s


def test_retry_delays():
    assert [retry_delay_s("tier", 401, "x", n) for n in range(4)] == [30, 60, 120, None]
    assert retry_delay_s("search", 401, None, 0) is None and retry_delay_s("search", 429, None, 1) == 2
    assert retry_delay_s("tier", None, "Timeout: read", 0) == 5 and retry_delay_s("tier", 200, "", 0) is None
    assert retry_delay_s("tier", None, "other", 0) is None and retry_delay_s("tier", 501, None, 0) is None
