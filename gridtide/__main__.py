"""Run a job with ``python -m gridtide``, or by passing this file to ``spark-submit``."""

import sys

from gridtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
