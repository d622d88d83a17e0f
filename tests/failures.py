"""Stopping a job midway, to see what it leaves behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, isnull, lit, rand

FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(owner: object, step: str, after_calls: int = 0) -> Iterator[None]:
    """The enclosed job must fail on reaching ``owner.step``, once that has run ``after_calls``."""
    original, calls = getattr(owner, step), []

    def stopping(*args: object, **kwargs: object) -> object:
        calls.append(args)
        if len(calls) > after_calls:
            raise RuntimeError(FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with mock.patch.object(owner, step, stopping), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Rows whose tasks fail when they are computed."""
    return rows.filter(isnull(assert_true(rand() > 1, lit(FAILURE_MESSAGE))))
