"""Run test modules in parallel worker processes, each with its own Spark session.

The tests wait on many small sequential Spark jobs, so a single process would leave most cores idle.
Set ``TEST_PROCESSES=1`` to run them serially.
"""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from pathlib import Path

import pytest
from _pytest.runner import runtestprotocol

_items_by_module: dict[Path, list[pytest.Item]] = {}


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    for item in session.items:
        _items_by_module.setdefault(item.path, []).append(item)
    num_workers = min(
        len(_items_by_module),
        int(os.environ.get("TEST_PROCESSES", min(4, (os.cpu_count() or 1) // 2))),
    )
    can_fork = "fork" in multiprocessing.get_all_start_methods()
    if (
        num_workers < 2
        or not can_fork
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    # Create the base temp directory before forking so that all workers share it.
    config._tmp_path_factory.getbasetemp()
    with ProcessPoolExecutor(num_workers, multiprocessing.get_context("fork")) as pool:
        paths_by_size = sorted(_items_by_module, key=lambda path: -path.stat().st_size)
        for future in as_completed(
            [pool.submit(_run_module, path) for path in paths_by_size]
        ):
            for data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True


def _run_module(path: Path) -> list[dict]:
    """Run a module's tests and return their serialized reports.

    Passing the session as the last test's ``nextitem`` keeps session-scoped fixtures alive for the next module.
    """
    items = _items_by_module[path]
    return [
        item.config.hook.pytest_report_to_serializable(
            config=item.config, report=report
        )
        for item, next_item in zip(items, [*items[1:], items[0].session])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]
