"""Entry point for `python -m tieout` and `spark-submit`."""

import sys

from tieout.cli import main

if __name__ == "__main__":
    sys.exit(main())
