"""Run with ``python -m rooktally.llm``, or pass this file to ``spark-submit``."""

import sys

from rooktally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
