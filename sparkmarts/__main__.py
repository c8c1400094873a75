"""Entry point for `python -m sparkmarts` and for `spark-submit`."""

from sparkmarts.cli import main

main()
