"""Fault injection helpers for simulating a failure partway through a job."""

import itertools
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


def fail_at_call(target, name: str, call_number: int, after: bool = False):
    """Return a patch that raises on the given call (1-based), before or `after` running the original function."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    return patch.object(target, name, wrapper)
