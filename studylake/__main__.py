"""Entry point for `python -m studylake` and for `spark-submit`."""

import sys

from studylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
