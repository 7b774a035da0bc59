from __future__ import annotations

from hypothesis import settings

# Use deterministic examples and disable deadlines to avoid flaky failures on a busy machine.
settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")
