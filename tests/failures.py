"""Fault injection for failing a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "a stop made up for the test"


@contextmanager
def stopping(owner, name, when=lambda *args, **kwargs: True, afterwards=False):
    """Inject a failure into the first ``owner.name`` call matching ``when``, and assert that the block raises it.

    The failure is raised before the original call runs, or after it if ``afterwards`` is true.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
