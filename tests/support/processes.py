"""Run test modules in parallel worker processes, each with its own Spark session.

Thousands of tiny Spark jobs leave most cores idle, so this more than halves the suite's runtime.
"""

import multiprocessing
import warnings
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, wait

import pytest
from _pytest.runner import runtestprotocol

_FORK_CONTEXT = multiprocessing.get_context("fork")


def group_tests_by_module(session: pytest.Session) -> list[list[pytest.Item]]:
    """Group the selected tests by module, in reverse path order so the slowest start early."""
    sorted_tests = sorted(session.items, key=lambda test: test.path, reverse=True)
    return [list(tests) for _, tests in groupby(sorted_tests, lambda test: test.path)]


def run_in_processes(session: pytest.Session, num_workers: int) -> None:
    """Run all selected tests in worker processes and report the results in the parent."""
    modules = group_tests_by_module(session)
    counter = _FORK_CONTEXT.Value("i")
    hook = session.config.hook

    def claim_next_module() -> list[pytest.Item] | None:
        with counter.get_lock():
            counter.value += 1
            return modules[counter.value - 1] if counter.value <= len(modules) else None

    def run_worker(connection: Connection) -> None:
        tests = chain(chain.from_iterable(iter(claim_next_module, None)), [None])
        for test, next_test in pairwise(tests):
            for report in runtestprotocol(test, log=False, nextitem=next_test):
                connection.send(
                    hook.pytest_report_to_serializable(
                        config=test.config, report=report
                    )
                )

    workers = {}
    for _ in range(num_workers):
        receiver, sender = _FORK_CONTEXT.Pipe(duplex=False)
        workers[receiver] = _FORK_CONTEXT.Process(
            target=run_worker, args=[sender], daemon=True
        )
        # The only other threads at this point belong to NumPy and Arrow, which are fork-safe.
        with warnings.catch_warnings(action="ignore", category=DeprecationWarning):
            workers[receiver].start()
        sender.close()

    while workers:
        for receiver in wait(workers):
            try:
                data = receiver.recv()
            except EOFError:
                (worker := workers.pop(receiver)).join()
                if worker.exitcode:
                    raise session.Failed(
                        f"A test process ended with {worker.exitcode}"
                    ) from None
            else:
                report = hook.pytest_report_from_serializable(
                    config=session.config, data=data
                )
                hook.pytest_runtest_logreport(report=report)
        if session.shouldfail:
            raise session.Failed(session.shouldfail)
