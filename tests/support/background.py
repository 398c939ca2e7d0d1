"""Helpers for running small Spark checks concurrently, since each one leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

_MAX_WORKERS = 6


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of the collected tests that use the requesting fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(test.callspec.params["name"] for test in tests))


def run_checks_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``check`` for each name and return the completed futures. ``result()`` re-raises any failure."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = {name: pool.submit(check, name) for name in names}
        wait(futures.values())
    return futures
