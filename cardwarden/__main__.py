"""CLI entry point for `python -m cardwarden` and `spark-submit`."""

import sys

from cardwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
