"""CLI entry point for `python -m pumpjack` and spark-submit."""

from pumpjack.cli import main

if __name__ == "__main__":
    main()
