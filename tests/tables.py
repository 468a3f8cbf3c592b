"""Where the tests find their input tables."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* table folders")
    return root


def tables(name: str) -> str:
    return os.path.join(data_root(), name)
