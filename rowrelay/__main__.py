"""Entry point: run `python -m rowrelay`, or pass this file to spark-submit."""

import sys

from rowrelay.cli import main

if __name__ == "__main__":
    sys.exit(main())
