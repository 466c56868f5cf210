"""Entry point for `python -m landfall` and spark-submit."""

import sys

from landfall.cli import main

sys.exit(main())
