"""CLI entry point for ``python -m tieout`` and ``spark-submit tieout/__main__.py``."""

from tieout.cli import main

main()
