"""CLI entry point for ``python -m sitemart`` and ``spark-submit``."""

from sitemart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
