"""Entry point for `python -m storemart` and `spark-submit`."""

import sys

from storemart.cli import main

sys.exit(main())
