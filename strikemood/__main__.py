"""CLI entry point for ``python -m strikemood`` and spark-submit."""

from strikemood.cli import main

if __name__ == "__main__":
    main()
