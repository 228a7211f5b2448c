"""Entry point for ``python -m spanhouse`` and ``spark-submit``."""

import sys

from spanhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
