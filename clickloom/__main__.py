"""Entry point for ``python -m clickloom`` and spark-submit."""

from clickloom.cli import main

main()
