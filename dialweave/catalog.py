"""Job and query discovery. To register one, define a public function in the relevant module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` (excluding imports), keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
