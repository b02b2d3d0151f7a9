"""Entry point for ``python -m formbook`` and for ``spark-submit``."""

from formbook.cli import main

main()
