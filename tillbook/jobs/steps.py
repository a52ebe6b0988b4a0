"""Jobs write each output through a step runner, which may skip steps that are already complete."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

StepRunner = Callable[[str, Callable[[], Any]], Any]


def run_step(name: str, action: Callable[[], Any]) -> Any:
    """Run the step unconditionally. Use ``Journal.once`` to skip completed steps."""
    return action()
