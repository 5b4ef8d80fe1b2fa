"""Entry point for `python -m tiermap` and for spark-submit."""

from tiermap.cli import main

main()
