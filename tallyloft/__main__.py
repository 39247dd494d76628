"""CLI entry point for ``python -m tallyloft``."""

import sys

from tallyloft.cli import main

sys.exit(main())
