"""Entry point for `python -m playtally` and spark-submit."""

from playtally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
