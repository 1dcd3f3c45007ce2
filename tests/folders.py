"""The folders of stored tables that tests read.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd;
it has no default, so a run without it fails at once rather than reading
some other data.
"""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
