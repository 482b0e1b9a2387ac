"""Where the tests find the sample tables."""

import os

# Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-row copy).
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
