"""CLI entry point for ``python -m loadledger``."""

import sys

from loadledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
