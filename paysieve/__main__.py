"""Entry point for `python -m paysieve` and for `spark-submit`."""

import sys

from paysieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
