"""Run the command-line entry points with ``python -m quarry``."""

import sys

from quarry.cli import main

main(sys.argv[1:])
