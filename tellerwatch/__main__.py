"""Entry point for `python -m tellerwatch` and for spark-submit."""

import sys

from tellerwatch.cli import main

sys.exit(main())
