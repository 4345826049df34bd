"""Run test cases concurrently, since a single query on tiny tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, check: Callable[[str, str], None]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``check(data_dir, name)`` for the ``tables`` and ``name`` of each selected test that uses the fixture."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_tests
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for tables, _ in cases}
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(check, data_dirs[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


def run_checks_concurrently(check: Callable[..., None], cases: list[tuple]) -> None:
    """Run ``check(*case)`` for all cases concurrently and raise the first failure in case order."""
    with ThreadPoolExecutor(len(cases)) as pool:
        list(pool.map(lambda case: check(*case), cases))
