"""Entry point for `python -m routeloom` and spark-submit."""

import sys

from routeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
