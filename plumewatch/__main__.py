"""CLI entry point. Run with ``python -m plumewatch`` or pass this file to spark-submit."""

import sys

from plumewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
